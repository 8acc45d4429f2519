"""Collocations: phrases whose words occur together more often than apart.

Frequent phrases are mined as Toivonen does.  A sample of the documents proposes
phrases.  A pass over all documents then counts the proposals and their negative
border, every phrase whose own shorter phrases are all proposed, by 64-bit keys.
The next pass counts those that may be frequent exactly, together with all that
may extend a frequent phrase of the border, which closes the search.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm.common import stored
from tessera.llm.filters import KeyFilter, key_filter
from tessera.operators.ordering import top_rows_per_group
from tessera.sources.tables import read_table

LONGEST = 4  # words of a phrase
_BREAK = b"\xff"  # occurs in no UTF-8 text
# Lower-cases A-Z and puts a break where a piece of text ends.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + _BREAK * 10)
PART_BITS = 12  # of a key, for the row that it is packed in; 32 more are kept
_TEXT_AT_ONCE, _HELD, _NAMES = 1 << 19, 1_000_000, 150_000
COUNTS = "lang string, phrase string, words int, a long"


class Words:
    """Numbers for the words of each language, with a key of 64 bits for each; 0 is a break."""

    def __init__(self) -> None:
        self.forget()

    def forget(self) -> None:
        self.names: list[bytes | None] = [None]
        self.langs: list[str | None] = [None]
        self.keys = np.zeros(1, np.uint64)
        self.of: dict[str, dict[bytes, int]] = {}

    def numbers(self, lang: str, found: list[bytes]) -> np.ndarray:
        known = self.of.setdefault(lang, {_BREAK: 0})
        new = [w for w in set(found) if w not in known]
        known.update(zip(new, range(len(self.names), len(self.names) + len(new))))
        self.names += new
        self.langs += [lang] * len(new)
        self.keys = np.concatenate([self.keys, np.fromiter((word_key(lang, w) for w in new), np.uint64, len(new))])
        return np.fromiter(map(known.__getitem__, found), np.int32, len(found))


def word_key(lang: str, word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word, xxhash.xxh32_intdigest(lang))


def longer_keys(keys: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Keys of phrases with one more word, from theirs without it and that of the word."""
    return (keys ^ keys >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + last


def word_runs(batches: Iterator[pa.RecordBatch], words: Words) -> Iterator[np.ndarray]:
    """The numbers of the words in all texts, a few megabytes at a time, with breaks between pieces."""
    for whole in batches:
        for begin in range(0, len(whole), 500):
            batch = whole.slice(begin, 500)
            langs = batch["lang"].dictionary_encode()
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                texts = batch["text"].filter(pc.equal(langs.indices, number)).cast(pa.binary()).to_pylist()
                data, at = _BREAK.join(texts).translate(_PLAIN), 0
                while at < len(data):
                    end = data.find(_BREAK, at + _TEXT_AT_ONCE)
                    end = len(data) if end < 0 else end
                    yield words.numbers(lang, [_BREAK, *data[at:end].replace(_BREAK, b" \xff ").split(), _BREAK])
                    at = end


def phrase_keys(docs: DataFrame, least: int, proposed: Broadcast | None = None) -> DataFrame:
    """``key`` of each phrase that may occur ``least`` times or more.

    Without ``proposed``, all phrases that can still grow are counted.  With it, all
    words are, and longer phrases if those without their last and without their
    first word are proposed.  Phrases whose keys begin with the same 44 bits are
    counted as one, and the other bits of a returned key are 0.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held, size = Words(), [], 0
        seen = np.zeros(1, np.int64)  # by word; longer phrases are too many to number
        for found in word_runs(batches, words):
            now = np.bincount(found, minlength=len(words.names))
            now[:len(seen)] += seen
            seen = now
            for keys, counted in islice(levels(words.keys[found], found > 0, proposed and proposed.value), 1, None):
                held.append(keys[counted])
                size += len(held[-1])
            if size > _HELD:
                yield from table(*np.unique(np.concatenate(held), return_counts=True))
                held, size = [], 0
            if len(words.names) > _NAMES:
                yield from table(words.keys[1:], seen[1:])
                words.forget()
                seen = np.zeros(1, np.int64)
        yield from table(words.keys[1:], seen[1:])
        if held:
            yield from table(*np.unique(np.concatenate(held), return_counts=True))

    def table(keys: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.argsort(keys)
        keys, n = keys[order], n[order]
        parts, first = np.unique((keys >> np.uint64(64 - PART_BITS)).astype(np.int32), return_index=True)
        starts = pa.array(np.append(first, len(keys)), pa.int32())
        rest = (keys >> np.uint64(32 - PART_BITS)).astype(np.uint32).view(np.int32)
        lists = [pa.ListArray.from_arrays(starts, pa.array(x)) for x in (rest, np.minimum(n, least).astype(np.int32))]
        yield from pa.table([pa.array(parts), *lists], ["part", "rest", "n"]).to_batches(1000)

    # A row holds what a task counted of one range of keys: it takes less than half the room of a row for each key.
    packed = docs.mapInArrow(count, "part int, rest array<int>, n array<int>").repartition("part")
    counts = packed.select("part", F.inline(F.arrays_zip("rest", "n"))).groupBy("part", "rest").agg(F.sum("n").alias("n"))
    key = F.shiftleft(F.col("part").cast("long"), 64 - PART_BITS).bitwiseOR(
        F.shiftleft(F.col("rest").cast("long").bitwiseAND(F.lit(0xFFFFFFFF)), 32 - PART_BITS))
    return counts.where(F.col("n") >= least).select(key.alias("key"))


def levels(words: np.ndarray, whole: np.ndarray, proposed: KeyFilter | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For phrases of one word, two and so on: the key of the one at each place, and whether it is counted."""
    keys = words
    for n in range(1, LONGEST + (proposed is not None)):
        if n > 1:
            keys, whole = longer_keys(keys[:-1], words[n - 1:]), grows[:-1] & grows[1:]
        yield keys, whole
        grows = whole.copy()
        if proposed:
            grows[whole] = proposed.has(keys[whole])


def phrase_counts(docs: DataFrame, proposed: Broadcast, frequent: Broadcast) -> DataFrame:
    """``lang, phrase, words, a`` with exact counts; the empty phrase counts all words.

    Of the phrases that were counted by their keys only ``frequent`` ones are.  Any
    other is counted if the phrases without its last and without its first word
    are, so whatever a frequent phrase outside the proposals leads to is found.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held, size = Words(), [], 0
        total: Counter[str] = Counter()
        for found in word_runs(batches, words):
            total[words.langs[found.max()]] += int((found > 0).sum())
            wanted = found > 0
            for n, (keys, before) in enumerate(levels(words.keys[found], found > 0, proposed.value), 1):
                wanted = wanted[:-1] & wanted[1:] if n > 1 else wanted
                known = np.flatnonzero(wanted & before)
                wanted[known] = frequent.value.has(keys[known])
                at = np.flatnonzero(wanted)
                held.append(np.stack([found[at + i] for i in range(n)], 1))
                size += len(at)
            if size > _HELD // 2 or len(words.names) > _NAMES:
                yield from summed(words, held)
                words.forget()
                held, size = [], 0
        yield from summed(words, held)
        langs = [lang for lang in total if lang is not None]
        yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array([""] * len(langs), pa.string()), pa.array([0] * len(langs), pa.int32()),
                                          pa.array([total[lang] for lang in langs], pa.int64())], ["lang", "phrase", "words", "a"])

    def summed(words: Words, held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        names, langs = pa.array(words.names, pa.binary()).cast(pa.string()), pa.array(words.langs, pa.string())
        for n in range(1, LONGEST + 1):
            rows = [h for h in held if h.shape[1] == n]
            if sum(map(len, rows)):
                ids, place = np.concatenate(rows), [str(i) for i in range(n)]
                table = pa.table(dict(zip(place, ids.T))).group_by(place, use_threads=False).aggregate([([], "count_all")])
                phrase = pc.binary_join_element_wise(*[names.take(table[p]) for p in place], " ")
                out = {"lang": langs.take(table["0"]), "phrase": phrase, "words": pa.array(np.full(len(table), n, np.int32)), "a": table["count_all"]}
                yield from pa.table(out).combine_chunks().to_batches(100_000)

    return docs.mapInArrow(count, COUNTS).groupBy("lang", "phrase", "words").agg(F.sum("a").alias("a"))


def frequent_phrases(docs: DataFrame, least: int = 30, sample: int = 8) -> DataFrame:
    """``lang, phrase, words, a``: phrases of up to four words that occur ``least`` times or more in a language.

    The empty phrase has the number of all words.  One in ``sample`` documents
    proposes phrases, at three quarters of the share of ``least`` that it should
    hold.  What it misses is never lost.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    part = texts.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(sample)) == 0) if sample > 1 else texts
    texts, part = texts.drop("doc_id"), part.drop("doc_id")
    proposed = context.broadcast(key_filter(phrase_keys(part, math.ceil(0.75 * least / sample))))
    frequent = context.broadcast(key_filter(phrase_keys(texts, least, proposed)))
    return stored(phrase_counts(texts, proposed, frequent).where((F.col("a") >= least) | (F.col("words") == 0)), "phrases")


def _exact(x: Column) -> Column:
    return x.cast("decimal(38,0)")


def collocations(docs: DataFrame, least: int = 30, sample: int = 8, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases by how seldom their parts occur without each other.

    A phrase of ``a`` occurrences is cut in two where the parts, of ``l`` and ``r``
    occurrences, hold together least: its score is 2,000,000 a / (l + r), rounded
    down.  Phrases of which at least 80% lie in one longer phrase are left out.  A null
    language is ``und``, and a null text is empty.
    """
    phrases = frequent_phrases(docs, least, sample)
    counts = phrases.where("words > 0").select("lang", F.col("phrase").alias("part"), F.col("a").alias("n"))
    found = phrases.where("words > 1")
    cuts = found.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    cuts = (cuts.join(counts.select("lang", F.col("part").alias("first"), F.col("n").alias("l")), ["lang", "first"])
            .join(counts.select("lang", F.col("part").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]))
    score = F.expr("(cast(2000000 as decimal(38,0)) * a) div (cast(l as decimal(38,0)) + r)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # A longer phrase occurs no more often than the phrases in it, so those with one word more decide.
    longer = found.where("words > 2").select("lang", F.col("a").alias("most"), F.explode(F.array(
        F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase"))
    held = longer.groupBy("lang", "phrase").agg(F.max("most").alias("most"))
    kept = (weakest.join(held, ["lang", "phrase"], "left").where(F.col("most").isNull() | (100 * _exact(F.col("most")) < 80 * _exact(F.col("a"))))
            .join(phrases.where("words = 0").select("lang", F.col("a").alias("n")), "lang"))
    ranked = top_rows_per_group(kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"), ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
