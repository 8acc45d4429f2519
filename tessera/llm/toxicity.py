"""Toxicity categories by a classifier chain of linear models over the words and stems present.

Each link predicts one category from a document's words and the probabilities
of the categories before it.  Links are trained with out-of-fold probabilities,
so later links see earlier ones as uncertain as they will be on new texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.common import stored
from tessera.sources.tables import read_table

# Words that name a category in documents labelled toxic; the models learn which other words go with them.
CATEGORY_TERMS = {"insult": ("idiot", "moron", "clown", "loser", "fool", "stupid", "jerk"),
                  "contempt": ("worthless", "pathetic", "disgusting", "trash", "scum", "garbage", "vermin")}
LABEL = "toxic"
MAX_LABELLED = 10_000
FEATURES = 512
FOLDS = 5
STEM_LENGTHS = (4, 5, 6, 7)


def distinct_words(text: str | None) -> set[str]:
    """The words of a text in lower case and without ASCII punctuation at the ends."""
    return {w.strip(punctuation) for w in set((text or "").lower().split())} - {""}


def stems(words: set[str], length: int) -> set[str]:
    """The first letters of all longer words, marked by a hyphen: compounds and inflected forms share them."""
    return {w[:length] + "-" for w in words if len(w) > length}


def word_features(text: str | None) -> set[str]:
    words = distinct_words(text)
    return words.union(*(stems(words, n) for n in STEM_LENGTHS))


def fit_linear(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 200) -> np.ndarray:
    """Logistic regression by accelerated gradient steps; the last column of ``x`` is the constant, which is not shrunk."""
    weights = np.zeros(x.shape[1])
    if len(y) == 0:
        return weights
    shrink = np.full(x.shape[1], ridge)
    shrink[-1] = 0
    probe = np.ones(x.shape[1])
    for _ in range(20):
        probe = x.T @ (x @ probe)
        probe /= np.linalg.norm(probe)
    step = 1 / (0.25 * np.linalg.norm(x @ probe) ** 2 * 1.05 / len(y) + ridge)
    ahead = weights
    for t in range(steps):
        new = ahead - step * (x.T @ (_sigmoid(x @ ahead) - y) / len(y) + shrink * ahead)
        ahead, weights = new + t / (t + 3) * (new - weights), new
    return weights


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class Chain:
    """A fitted chain: its words, categories, one weight vector per category, and the threshold of the last one."""
    vocabulary: dict[str, int]
    scale: np.ndarray
    categories: list[str]
    weights: list[np.ndarray]
    threshold: float

    def probabilities(self, texts: Sequence[str | None]) -> np.ndarray:
        """One row per text, one column per category in chain order."""
        x = np.zeros((len(texts), len(self.vocabulary)))
        for i, text in enumerate(texts):
            x[i, [self.vocabulary[w] for w in word_features(text) & self.vocabulary.keys()]] = 1
        x, one = x * self.scale, np.ones((len(texts), 1))
        known = np.zeros((len(texts), 0))
        for weights in self.weights:
            known = np.hstack([known, _sigmoid(np.hstack([x, known, one]) @ weights)[:, None]])
        return known


def fit_chain(x: np.ndarray, labels: np.ndarray, folds: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The weights of each link, and the out-of-fold probabilities of every category."""
    one, known, weights = np.ones((len(x), 1)), np.zeros((len(x), 0)), []
    for y in labels.T:
        inputs, held_out = np.hstack([x, known, one]), np.zeros(len(x))
        for fold in np.unique(folds):
            out = folds == fold
            held_out[out] = _sigmoid(inputs[out] @ fit_linear(inputs[~out], y[~out]))
        weights.append(fit_linear(inputs, y))
        known = np.hstack([known, held_out[:, None]])
    return weights, known


def best_threshold(p: np.ndarray, y: np.ndarray) -> float:
    """The cut with the best F1, in the middle of the gap below it; 1.0, which nothing passes, if no row is positive."""
    if not y.any():
        return 1.0
    order = np.argsort(-p, kind="stable")
    ranked, hits = p[order], np.cumsum(y[order])
    f1 = 2 * hits / (np.arange(1, len(y) + 1) + y.sum())
    f1[:-1][ranked[:-1] == ranked[1:]] = -1  # equal scores stay together
    best = int(np.argmax(f1))
    return float((ranked[best] + (ranked[best + 1] if best + 1 < len(ranked) else 0)) / 2)


def train_chain(docs: DataFrame, labels: DataFrame, terms: Mapping[str, Sequence[str]] = CATEGORY_TERMS,
                max_labelled: int = MAX_LABELLED, features: int = FEATURES) -> Chain:
    """Fit a chain for the categories of ``terms`` and then ``toxic``.

    A labelled-toxic document belongs to a category if it holds one of its
    terms.  At most ``max_labelled`` labelled documents are used, chosen by a hash
    of their ids, with the ``features`` words that tell toxic ones apart best.
    Labels that are null, or whose document is missing, are left out; of
    documents that share an id, one is used.
    """
    chosen = (labels.where(F.col(LABEL).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(F.col(LABEL).cast("int")).alias("y"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "y": batch["y"],
                                "words": [sorted(word_features(t)) for t in batch["text"]]})

    # One text for each id: the rows that come to the driver stay within the bound however often an id repeats.
    held = stored(sample.mapInPandas(listed, "doc_id long, y int, words array<string>")
                  .groupBy("doc_id", "y").agg(F.min("words").alias("words")), "labelled-words")
    total, positive = held.agg(F.count("*"), F.coalesce(F.sum("y"), F.lit(0))).first()
    counts = held.select("y", F.explode("words").alias("word")).groupBy("word").agg(F.sum("y").alias("p"), F.count("*").alias("n"))
    odds = F.log((F.col("p") + 0.5) / (positive + 1)) - F.log((F.col("n") - F.col("p") + 0.5) / (total - positive + 1))
    expected = F.col("n") * positive / max(total, 1)
    telling = counts.where("n > 1").select("word", odds.alias("odds"), (F.pow(F.col("p") - expected, F.lit(2)) / (expected + 1)).alias("gain"))
    picked = telling.orderBy(F.desc("gain"), "word").limit(features).collect()
    vocabulary = {r.word: i for i, r in enumerate(picked)}
    names = F.array(*[F.lit(r.word) for r in picked]).cast("array<string>")
    known = sorted({t for group in terms.values() for t in group})
    rows = held.select("doc_id", "y", F.array_intersect("words", names).alias("words"),
                       F.array_intersect("words", F.array(*[F.lit(t) for t in known])).alias("terms")).orderBy("doc_id").collect()
    x, y = np.zeros((len(rows), len(picked))), np.zeros((len(rows), len(terms) + 1))
    for i, r in enumerate(rows):
        x[i, [vocabulary[w] for w in r.words]] = 1
        y[i] = [*(bool(r.y and set(group) & set(r.terms)) for group in terms.values()), r.y]
    scale = np.clip(np.abs([r.odds for r in picked]), 0.1, 4.0) if picked else np.zeros(0)
    weights, held_out = fit_chain(x * scale, y, np.arange(len(rows)) % FOLDS)
    return Chain(vocabulary, scale, [*terms, LABEL], weights, best_threshold(held_out[:, -1], y[:, -1]) if rows else 1.0)


def toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """Each row of ``docs`` as a struct ``doc``, and a struct ``verdict``: a probability for each category and ``rejected``.

    Whole texts are read; a null or empty text has no words, and repeated rows
    score alike.
    """
    model = docs.sparkSession.sparkContext.broadcast(chain)
    schema = ", ".join(f"`{c}` double" for c in chain.categories) + ", rejected boolean"

    @F.pandas_udf(schema)
    def score(texts: pd.Series) -> pd.DataFrame:
        p = model.value.probabilities(texts.tolist())
        return pd.DataFrame(p, columns=model.value.categories).assign(rejected=p[:, -1] > model.value.threshold)

    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), score(docs["text"]).alias("verdict"))


def drop_toxic(docs: DataFrame, chain: Chain) -> DataFrame:
    """The documents that the chain does not reject."""
    return toxicity(docs, chain).where(~F.col("verdict.rejected")).select("doc.*")


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of each toxicity category for every document, and whether it counts as toxic."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity(docs, train_chain(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc.doc_id", F.col("verdict.rejected").alias("toxic"),
                         *[F.col(f"verdict.{c}").alias(f"p_{c}") for c in [*CATEGORY_TERMS, LABEL]])
