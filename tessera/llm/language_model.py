"""Scoring texts by a log-bilinear language model over word classes.

The most frequent words are classes of their own; all others share classes by
their endings.  A word's probability is that of its class after the word before
it, times its share of the class after that word's class.  Every word seen often
enough has vectors of its own for both, learned from its pair counts over all
training documents, so the model grows with the vocabulary.  The classes' vectors
are learned first; each word's are then fit to them by itself, in parallel.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm.common import stored
from tessera.llm.filters import key_filter
from tessera.operators.sampling import k_smallest_threshold
from tessera.sources.tables import read_table

HEAD_WORDS = 768
ENDINGS = 256
KNOWN_WORDS = 300_000
OWN_COUNT = 100  # a word seen this often has vectors of its own
DIMENSIONS, NOISE = 24, 10
GROUP, BLOCK = 64, 8  # words, and classes, whose neighbours share a row
PRIOR = 2.0
FOLDS, HELD_OUT_FOLD = 7, 2
END = b""  # the token after a text's last word, and the context of its first
_FLUSH = 500_000
_TEXTS_AT_ONCE = 200


class Classes(dict):
    """Word to class: frequent words by number, any other word by a hash of its last three bytes."""

    def __init__(self, heads: Iterable[bytes]):
        super().__init__((w, i) for i, w in enumerate(heads))
        self.heads = len(self)
        self.size = self.heads + ENDINGS

    def __missing__(self, word: bytes) -> int:
        return self.heads + crc32(word[-3:]) % ENDINGS


def tokens(text: str | None) -> list[bytes]:
    """Words with A-Z lower-cased, then one end."""
    return [*(text or "").encode().lower().split(), END]


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training; one without an id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, c`` over all texts; each task adds up its own words before the shuffle."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(tokens(text))
                if len(seen) > _FLUSH:
                    yield table(seen)
                    seen.clear()
        if seen:
            yield table(seen)

    def table(seen: Counter[bytes]) -> pd.DataFrame:
        return pd.DataFrame({"word": [w.decode() for w in seen], "c": np.fromiter(seen.values(), np.int64, len(seen))})

    return docs.select("text").mapInPandas(count, "word string, c long").groupBy("word").agg(F.sum("c").alias("c"))


def token_runs(texts: list[str | None]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """The tokens of several texts in a row, and where each text ends; the end before each first word is its context."""
    for begin in range(0, len(texts), _TEXTS_AT_ONCE):
        found = [tokens(t) for t in texts[begin:begin + _TEXTS_AT_ONCE]]
        yield list(chain.from_iterable(found)), np.cumsum([len(f) for f in found])


def word_keys(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def neighbours(docs: DataFrame, classes: Classes, frequent: Broadcast, groups: int) -> DataFrame:
    """``part, words, sizes, other``: the classes after each word and, from ``classes.size`` on, before it, as packed numbers.

    The end token stands before a text's first word.  Of the words in classes of
    several only ``frequent`` ones are there.  They are dealt to ``groups`` by a hash,
    and a row holds what a task met of one group: ``other`` repeats a class as often
    as it occurs, and ``sizes`` tells how many of its numbers are each word's.  Rows of
    negative parts are for blocks of whole classes: how often each class comes after them.
    """
    size, heads = classes.size, classes.heads

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, np.int64)
        codes: dict[bytes, int] = {}  # class of a word, plus ``size`` times its number if its neighbours are listed
        names: list[bytes] = []
        keys: list[np.ndarray] = []
        held = 0
        for batch in batches:
            for found, _ in token_runs(batch.column(0).to_pylist()):
                new = [w for w in set(found) if w not in codes]
                for w, own in zip(new, frequent.value.has(word_keys(new)).tolist()):
                    codes[w] = classes[w]
                    if own and codes[w] >= heads:
                        names.append(w)
                        codes[w] += size * len(names)
                code = np.fromiter(map(codes.__getitem__, found), np.int64, len(found))
                number, ids = np.divmod(code, size)
                after, before = np.roll(ids, -1), np.roll(ids, 1)
                pairs += np.bincount(ids * size + after, minlength=size * size)
                own = np.flatnonzero(number)
                at = (number[own] - 1) * (2 * size)
                narrow = np.int32 if len(names) * 2 * size < 2**31 else np.int64
                keys += [(at + after[own]).astype(narrow), (at + size + before[own]).astype(narrow)]
                held += 2 * len(own)
                if held > 8 * _FLUSH or len(codes) > _FLUSH:
                    if held:
                        yield listed(names, keys)
                    codes, names, keys, held = {}, [], [], 0
        if held:
            yield listed(names, keys)
        blocks = [pairs[i:i + BLOCK * size].tobytes() for i in range(0, len(pairs), BLOCK * size)]
        yield pa.RecordBatch.from_arrays([pa.array(range(-len(blocks), 0), pa.int32()), pa.nulls(len(blocks), pa.list_(pa.string())),
                                          pa.nulls(len(blocks), pa.list_(pa.int32())), pa.array(blocks, pa.binary())], ["part", "words", "sizes", "other"])

    def listed(names: list[bytes], held: list[np.ndarray]) -> pa.RecordBatch:
        """Empties ``held``: its numbers are the most that a task holds, so they are joined and changed in place."""
        keys = np.concatenate(held)
        held.clear()
        group = (word_keys(names) % np.uint64(groups)).astype(np.int32)
        order = np.argsort(group, kind="stable")
        moved = np.empty(len(order), keys.dtype)  # what brings a word's numbers to its place in ``order``
        moved[order] = (np.arange(len(order)) - order) * (2 * size)
        for i in range(0, len(keys), _FLUSH):
            part = keys[i:i + _FLUSH]
            part += moved[part // (2 * size)]
        keys.sort()
        starts = np.searchsorted(keys, (np.arange(len(names) + 1) * (2 * size)).astype(keys.dtype))
        parts, first = np.unique(group[order], return_index=True)
        first = np.append(first, len(names))
        lists = lambda values: pa.ListArray.from_arrays(pa.array(first, pa.int32()), values)
        packed = pa.Array.from_buffers(pa.binary(), len(parts), [None, pa.py_buffer((starts[first] * 2).astype(np.int32)), pa.py_buffer((keys % (2 * size)).astype(np.uint16))])
        return pa.RecordBatch.from_arrays([pa.array(parts), lists(pa.array([names[i].decode() for i in order], pa.string())),
                                           lists(pa.array(np.diff(starts), pa.int32())), packed], ["part", "words", "sizes", "other"])

    return docs.select("text").mapInArrow(count, "part int, words array<string>, sizes array<int>, other binary")


def by_part(near: DataFrame) -> DataFrame:
    return near.repartition("part").sortWithinPartitions("part")


def rows_of_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """Each part and its rows, which follow each other."""
    return groupby((row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))), itemgetter(0))


def summed(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[list[str], np.ndarray]]:
    """The words of one group after the other, with how often each class stands beside each word."""
    for _, rows in rows_of_parts(batches):
        place: dict[str, int] = {}
        total, waiting, held = np.zeros(0, np.int64), [], 0

        def added() -> np.ndarray:
            more = np.bincount(np.concatenate(waiting), minlength=len(place) * width)
            more[:len(total)] += total
            return more

        for _, words, sizes, other in rows:
            ids = np.array([place.setdefault(w, len(place)) for w in words])
            waiting.append(np.repeat(ids * width, sizes) + np.frombuffer(other, np.uint16))
            held += len(waiting[-1])
            if held > _FLUSH:
                total, waiting, held = added(), [], 0
        yield list(place), (added() if waiting else total).reshape(-1, width)


def pair_counts(near: DataFrame, size: int) -> np.ndarray:
    """How often each class follows each other, from the rows of whole classes."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in rows_of_parts(batches):
            total = sum(np.frombuffer(n, np.int64) for _, n in rows)
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["part", "n"])

    table = by_part(near.where("part < 0").select("part", "other")).mapInArrow(add, "part int, n binary").toArrow().sort_by("part")
    found = np.frombuffer(b"".join(table["n"].to_pylist()), np.int64)
    return (found if len(found) else np.zeros(size * size)).reshape(size, size).astype(float)


def train_classes(pairs: np.ndarray, dimensions: int = DIMENSIONS, noise: int = NOISE, steps: int = 150, rate: float = 0.05) -> list[np.ndarray]:
    """Fit ``score(w | h) = r_h . q_w + b_w`` for classes by noise-contrastive estimation; return all r, q and b.

    Every observed pair is told apart from ``noise`` draws of the words' own
    frequencies.  Both sides are weighed by their expected counts, so a step is
    a few matrix products over the whole corpus and training is repeatable.
    """
    total = pairs.sum()
    common = (pairs.sum(0) + 0.5) / (total + 0.5 * len(pairs))
    random = np.random.default_rng(0)
    params = [random.normal(0, 0.1, (len(pairs), dimensions)).astype(np.float32),
              random.normal(0, 0.1, (len(pairs), dimensions)).astype(np.float32), np.log(common).astype(np.float32)]
    seen = (pairs / total).astype(np.float32)
    drawn = (noise * seen.sum(1, keepdims=True) * common).astype(np.float32)
    shift = np.log(noise * common).astype(np.float32)
    # Rows of rare classes have small gradients; Adam's steps do not depend on their size.
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for t in range(1, steps + 1):
        real = 1 / (1 + np.exp(np.clip(shift - params[0] @ params[1].T - params[2], -30, 30)))
        pull = seen * (1 - real) - drawn * real
        gradients = [pull @ params[1] - 1e-7 * params[0], pull.T @ params[0] - 1e-7 * params[1], pull.sum(0)]
        for p, g, m, v in zip(params, gradients, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p += rate * (1 - t / (steps + 1)) * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-9)
    return params


def log_total(scores: np.ndarray) -> np.ndarray:
    """The logarithm of each row's summed exponentials."""
    most = scores.max(1, keepdims=True)
    return most + np.log(np.exp(scores - most).sum(1, keepdims=True))


def normalised(contexts: np.ndarray, outputs: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Log10 probabilities of each class after each other."""
    scores = (contexts @ outputs.T + bias).astype(np.float64)
    return ((scores - log_total(scores)) / np.log(10)).astype(np.float32)


def train(pairs: np.ndarray) -> np.ndarray:
    """Normalised log10 probabilities of each class after each other, learned from their pair counts."""
    return normalised(*train_classes(pairs))


def fit(start: np.ndarray, others: np.ndarray, bias: np.ndarray | float, seen: np.ndarray, drawn: np.ndarray, shift: np.ndarray | float,
        steps: int = 30, rate: float = 0.2) -> np.ndarray:
    """Vectors of words, each by itself, against the fixed vectors of classes; few counts leave a word near its start."""
    words, first, second = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for t in range(1, steps + 1):
        real = 1 / (1 + np.exp(np.clip(shift - words @ others.T - bias, -30, 30)))
        g = (seen - (seen + drawn) * real) @ others - PRIOR * (words - start)
        first += 0.1 * (g - first)
        second += 0.01 * (g * g - second)
        words += rate * (1 - t / (steps + 1)) * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.99 ** t)) + 1e-9)
    return words


def own_vectors(near: DataFrame, classes: Classes, pairs: np.ndarray, params: list[np.ndarray]) -> DataFrame:
    """``word, class, c, vectors`` of each word in ``near``: its vector as a context, the logarithm that normalises it, and its vector as an output."""
    size = classes.size
    contexts, outputs, bias = params
    common = ((pairs.sum(0) + 0.5) / (pairs.sum() + 0.5 * size)).astype(np.float32)
    after = (pairs / np.maximum(pairs.sum(0), 1)).T.astype(np.float32)  # by class, the share of its words that follow each class
    given = near.sparkSession.sparkContext.broadcast((classes, contexts, outputs, bias, common, after))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, contexts, outputs, bias, common, after = given.value
        for words, counts in summed(batches, 2 * size):
            ids, counts = np.array([classes[w.encode()] for w in words]), counts.astype(np.float32)
            n = counts[:, :size].sum(1, keepdims=True)
            context = fit(contexts[ids], outputs, bias, counts[:, :size], NOISE * n * common, np.log(NOISE * common))
            output = fit(np.zeros_like(context), contexts, 0, counts[:, size:], NOISE * n * after[ids], np.float32(np.log(NOISE)))
            vectors = np.hstack([context, log_total(context @ outputs.T + bias), output]).astype(np.float32)
            starts = pa.array(np.arange(len(words) + 1) * vectors.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(ids, pa.int32()), pa.array(n[:, 0].astype(np.int64)),
                                              pa.ListArray.from_arrays(starts, pa.array(vectors.ravel()))], ["word", "class", "c", "vectors"])

    return by_part(near.where("part >= 0")).mapInArrow(learn, "word string, class int, c long, vectors array<float>")


def class_totals(own: DataFrame, mass: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """What the weights of each class's words add up to after each class: their counts, changed by the words' own vectors."""
    size = len(mass)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            output = batch["vectors"].flatten().to_numpy().reshape(len(batch), -1)[:, DIMENSIONS + 1:]
            for i in range(0, len(batch), 1000):
                part = slice(i, i + 1000)
                np.add.at(total, batch["class"].to_numpy()[part], np.expm1(output[part] @ contexts.T) * (batch["c"].to_numpy()[part, None] + 1.0))
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total.ravel()[cell])], ["cell", "x"])

    table = own.select("class", "c", "vectors").mapInArrow(add, "cell long, x double").groupBy("cell").agg(F.sum("x").alias("x")).toArrow()
    totals = np.repeat(mass[:, None], size, 1)
    totals.ravel()[table["cell"].to_numpy()] += table["x"].to_numpy()
    return totals.T


def gains(vectors: np.ndarray, ids: np.ndarray, before: np.ndarray, after: np.ndarray, params: list[np.ndarray], chances: np.ndarray) -> np.ndarray:
    """What words' own vectors change in log10 probability: of the word after ``before``, and of ``after`` following it."""
    contexts, outputs, bias = params
    context, total, output = vectors[:, :DIMENSIONS], vectors[:, DIMENSIONS], vectors[:, DIMENSIONS + 1:]
    own = np.einsum("ij,ij->i", context, outputs[after]) + bias[after] - total + np.einsum("ij,ij->i", output, contexts[before])
    return own / np.log(10) - chances[ids, after]


def scored(docs: DataFrame) -> DataFrame:
    """One row per document with its log10 probability by word frequencies and by the model.

    All training documents are learned from, and all whole texts are scored.  A
    null text is empty: it has the end token only.  An unseen word has the
    probability of a word of its class that was never seen.  The frequent words'
    counts go to every task; the others are joined.
    """
    spark = docs.sparkSession
    marked = docs.select("doc_id", "text", is_held_out(docs["doc_id"]).alias("held_out"))
    training = marked.where(~F.col("held_out"))
    counts = stored(word_counts(training), "word-counts")
    total, distinct, n_often = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*"), F.count_if(F.col("c") >= OWN_COUNT)).first()
    rarity = F.lit(2**62) - F.col("c")
    cut = k_smallest_threshold(counts, rarity, KNOWN_WORDS)
    table = counts.where(rarity < cut[0]).toArrow() if cut else counts.toArrow()
    table = table.sort_by([("c", "descending"), ("word", "ascending")])
    known = dict(zip((w.encode() for w in table["word"].to_pylist()), table["c"].to_pylist()))
    classes = Classes(list(known)[:HEAD_WORDS])

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mass = np.zeros(classes.size)
        for batch in batches:
            np.add.at(mass, [classes[w.encode()] for w in batch["word"]], batch["c"].to_numpy() + 1.0)
        yield pd.DataFrame({"class": np.arange(classes.size), "mass": mass})

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(word_keys(w.encode() for w in batch["word"].to_pylist()).view(np.int64))], ["key"])

    mass = np.ones(classes.size)  # one for the unseen words of a class
    for r in counts.mapInPandas(weigh, "class int, mass double").groupBy("class").agg(F.sum("mass").alias("mass")).collect():
        mass[r["class"]] += r["mass"]
    # If the words that are not known are too rare for vectors of their own, only their counts matter.
    all_known = cut is None or cut[0] >= 2**62 - OWN_COUNT + 1
    often = counts.where(F.col("c") >= OWN_COUNT).select("word")
    frequent = spark.sparkContext.broadcast(key_filter(often.mapInArrow(keys, "key long")))
    near = stored(neighbours(training, classes, frequent, n_often // GROUP + 1), "neighbours")
    pairs = pair_counts(near, classes.size)
    params = train_classes(pairs) if total else [np.zeros((classes.size, DIMENSIONS), np.float32)] * 2 + [np.zeros(classes.size, np.float32)]
    chances = normalised(*params)
    own = stored(own_vectors(near, classes, pairs, params), "word-vectors")
    share = np.log10(class_totals(own, mass, params[0]))
    share[:, :classes.heads] = 0
    place = {w: i for i, w in enumerate(known)}
    table = (own if all_known else own.where(F.col("c") > 2**62 - cut[0])).select("word", "vectors").toArrow()
    vectors = table["vectors"].combine_chunks().flatten().to_numpy().reshape(len(table), 2 * DIMENSIONS + 1)
    vector_of = np.full(len(known) + 1, -1, np.int32)
    for i, word in enumerate(table["word"].to_pylist()):
        vector_of[place.get(word.encode(), -1)] = i
    vector_of[-1] = -1
    logs = np.log10(np.array([*known.values(), 0]) + 1.0)
    class_of = np.array([*(classes[w] for w in known), -1])
    model = spark.sparkContext.broadcast((classes, params, chances, share.astype(np.float32), place, class_of, logs, vectors, vector_of))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, params, chances, share, place, class_of, logs, vectors, vector_of = model.value
        for batch in batches:
            begin = 0
            for found, ends in token_runs(batch["text"].to_pylist()):
                at = np.fromiter((place.get(w, -1) for w in found), np.int64, len(found))
                ids, rare = class_of[at], np.flatnonzero(at < 0)
                ids[rare] = [classes[found[i]] for i in rare]
                before, after, starts = np.roll(ids, 1), np.roll(ids, -1), np.concatenate([[0], ends[:-1]])
                likely = chances[before, ids].astype(np.float64) - share[before, ids] + np.where(ids < classes.heads, 0, logs[at])
                own = np.flatnonzero(vector_of[at] >= 0)
                likely[own] += gains(vectors[vector_of[at[own]]], ids[own], before[own], after[own], params, chances)
                parts = pa.array(np.concatenate([[0], np.searchsorted(rare, ends)]), pa.int32())
                lists = [pa.ListArray.from_arrays(parts, pa.array(x, kind)) for x, kind in (
                    ([found[i].decode() for i in rare], pa.string()), (before[rare], pa.int32()), (after[rare], pa.int32()))]
                part, begin = batch.slice(begin, len(ends)), begin + len(ends)
                sums = [np.diff(ends, prepend=0), *(np.add.reduceat(x, starts) for x in ((at >= 0).astype(np.int64), logs[at], likely))]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["held_out"], *map(pa.array, sums), *lists],
                                                 ["doc_id", "held_out", "n_tokens", "n_known", "base", "model", "rare", "before", "after"])

    def weigh_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, params, chances, *_ = model.value
        for batch in batches:
            extra = np.zeros(len(batch))
            found = batch["vectors"].is_valid()
            part = batch.filter(found)
            ids, before, after = (part[c].to_numpy() for c in ("class", "before", "after"))
            extra[found.to_numpy(zero_copy_only=False)] = gains(part["vectors"].flatten().to_numpy().reshape(len(part), 2 * DIMENSIONS + 1), ids, before, after, params, chances)
            yield pa.RecordBatch.from_arrays([batch["row"], batch["c"], pa.array(extra)], ["row", "c", "extra"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    first = stored(marked.mapInArrow(score, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, base double, model double, "
                                             "rare array<string>, before array<int>, after array<int>")
                   .withColumn("row", F.monotonically_increasing_id()), "scores")
    # Only words seen in training add anything: log10(0 + 1) is 0.
    met = first.select("row", F.explode(F.arrays_zip("rare", "before", "after")).alias("x")).select("row", F.col("x.rare").alias("word"), "x.before", "x.after")
    if all_known:
        met = met.join(counts, "word").withColumn("extra", F.lit(0.0))
    else:
        words = stored(counts.join(own.drop("c"), "word", "left"), "words")
        met = met.join(words, "word").select("row", "c", "class", "vectors", "before", "after").mapInArrow(weigh_rare, "row long, c long, extra double")
    rare = met.groupBy("row").agg(F.sum(F.log10(F.col("c") + 1)).alias("logs"), F.sum("extra").alias("extra"), F.count("*").alias("n"))
    logs_of_rare, n = F.coalesce("logs", F.lit(0.0)), F.coalesce("n", F.lit(0))
    return first.drop("rare", "before", "after").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + n).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + logs_of_rare - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("model") + logs_of_rare + F.coalesce("extra", F.lit(0.0))).alias("score"))


def scored_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document's text is, by word frequencies and by the language model."""
    return scored(read_table(spark, data_dir, "documents"))
