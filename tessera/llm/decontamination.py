"""Benchmark decontamination by greedy string tiling.

A document is contaminated by a benchmark item if non-overlapping matching
passages ("tiles") cover enough of the item, in whatever order they appear.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.common import stored, word_count
from tessera.sources.tables import read_table

MIN_MATCH_WORDS = 5
MIN_COVERAGE = 0.6
BLOCK_WORDS = 2_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BREAK = -1  # stands for a word that is in no item; it matches nothing


def tokens(text: str | None) -> list[bytes]:
    """Words with A-Z lower-cased and ASCII punctuation cut from both ends."""
    return [w for w in (x.strip(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~") for x in (text or "").encode().lower().split()) if w]


def window_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """The Karp-Rabin hash of every window of ``length`` ids, modulo 2^64.

    The hash of 2n ids is made from those of n, so no power of the factor is
    ever undone: any length takes about log2(length) vector operations.
    """
    level = (ids.astype(np.int64).view(np.uint64) + np.uint64(2)) * _FACTOR
    level ^= level >> np.uint64(29)
    out, have, size, power = None, 0, 1, _FACTOR
    with np.errstate(over="ignore"):
        while True:
            if length & size:
                if out is None:
                    out = level
                else:
                    n = len(ids) - have - size + 1
                    out = out[:n] * power + level[have:have + n]
                have += size
            if have == length:
                return out[:len(ids) - length + 1]
            level = level[:-size] * power + level[size:]
            power = power * power
            size *= 2


def _open_windows(free: np.ndarray, length: int) -> np.ndarray:
    """Starts of the windows of ``length`` places that are all free."""
    taken = np.concatenate([[0], np.cumsum(~free)])
    return np.nonzero(taken[length:] == taken[:-length])[0]


def tiles(doc: np.ndarray, item: np.ndarray, min_match: int = MIN_MATCH_WORDS) -> list[tuple[int, int, int]]:
    """Greedy string tiling: ``(doc_start, item_start, length)`` of non-overlapping matches, longest first.

    Each pass looks for matches of at least ``length`` unmarked words by their
    hashes, extends them, and marks the longest that are still free; then the
    length shrinks.  Negative ids match nothing.
    """
    free_doc, free_item = doc >= 0, item >= 0
    found: list[tuple[int, int, int]] = []
    length = min(len(doc), len(item))
    while length >= min_match:
        at_item = _open_windows(free_item, length)
        at_doc = _open_windows(free_doc, length)
        hashes = window_hashes(item, length)[at_item]
        order = np.argsort(hashes, kind="stable")
        ordered, doc_hashes = hashes[order], window_hashes(doc, length)[at_doc]
        left, right = np.searchsorted(ordered, doc_hashes, "left"), np.searchsorted(ordered, doc_hashes, "right")
        matches = []
        for d in np.nonzero(right > left)[0]:
            p = int(at_doc[d])
            for q in at_item[order[left[d]:right[d]]]:
                q = int(q)
                if p and q and free_doc[p - 1] and free_item[q - 1] and doc[p - 1] == item[q - 1]:
                    continue  # inside a match that began earlier
                n = 0
                while (p + n < len(doc) and q + n < len(item) and free_doc[p + n] and free_item[q + n]
                       and doc[p + n] == item[q + n]):
                    n += 1
                if n >= length:
                    matches.append((-n, p, q))
        for n, p, q in sorted(matches):
            if free_doc[p:p - n].all() and free_item[q:q - n].all():
                free_doc[p:p - n] = free_item[q:q - n] = False
                found.append((p, q, -n))
        if length == min_match:
            # Parts of matches that lost places to a longer tile may still be long enough.
            if not any(free_doc[p:p - n].any() and free_item[q:q - n].any() for n, p, q in matches):
                break
        else:
            length = max(min_match, length // 2)
    return found


class ItemBlock:
    """Benchmark items with a vocabulary and the sorted hashes of their seeds, ready for any text."""

    def __init__(self, items: list[tuple[object, str]], min_match: int):
        self.min_match, self.vocabulary = min_match, {}
        words = [(key, tokens(text)) for key, text in items]
        words = [(key, w) for key, w in words if len(w) >= min_match]
        self.items = [(key, np.array([self.vocabulary.setdefault(x, len(self.vocabulary)) for x in w])) for key, w in words]
        seeds = [window_hashes(ids, min_match) for _, ids in self.items]
        hashes = np.concatenate([*seeds, np.zeros(0, np.uint64)])
        owners = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owners = hashes[order], owners[order]

    def leaks(self, text: str | None) -> Iterator[tuple[object, int, int, int]]:
        """``(item, words of the item, covered words, tiles)`` for every item that shares a seed with the text."""
        if not self.items:
            return
        known = self.vocabulary.get
        ids = np.array([known(w, _BREAK) for w in tokens(text)])
        if len(ids) < self.min_match:
            return
        starts = _open_windows(ids >= 0, self.min_match)
        if not len(starts):
            return
        hashes = window_hashes(ids, self.min_match)[starts]
        left, right = np.searchsorted(self.hashes, hashes, "left"), np.searchsorted(self.hashes, hashes, "right")
        places = defaultdict(list)
        for d in np.nonzero(right > left)[0]:
            for owner in set(self.owners[left[d]:right[d]].tolist()):
                places[owner].append(starts[d])
        for owner, at in places.items():
            key, item = self.items[owner]
            # Only words inside a shared seed can be part of a tile.
            seen = np.zeros(len(ids) + 1, bool)
            for k in range(self.min_match):
                seen[np.array(at) + k] = True
            kept = np.nonzero(seen)[0]
            gaps = np.nonzero(np.diff(kept) > 1)[0] + 1
            found = tiles(np.insert(ids[kept], gaps, _BREAK), item, self.min_match)
            yield key, len(item), sum(n for _, _, n in found), len(found)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH_WORDS,
                    min_coverage: float = MIN_COVERAGE, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per document and benchmark item whose tiles cover at least ``min_coverage`` of the item's words.

    Columns: ``doc_id``, ``item_id``, ``item_words``, ``covered_words``,
    ``n_tiles``, ``coverage``.  The items are sent to the tasks in blocks of
    about ``block_words`` words, so a benchmark of any size is compared with
    every document in bounded memory and without a shuffle of the texts.  Items
    with fewer than ``min_match`` words cannot be found; null texts match
    nothing; repeated rows give repeated results.
    """
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, "
              "item_words long, covered_words long, n_tiles long, coverage double")
    sized = stored(benchmark.select("item_id", "text", word_count(F.col("text")).alias("size")), "benchmark-items")
    blocks = max(1, -(-(sized.agg(F.sum("size")).first()[0] or 0) // block_words))
    result = None
    for k in range(blocks):
        part = sized.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        block = docs.sparkSession.sparkContext.broadcast(ItemBlock([(r.item_id, r.text) for r in part.toLocalIterator()], min_match))

        def compare(batches: Iterator[pd.DataFrame], block=block) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(doc_id, item, size, covered, n, covered / size) for doc_id, text in zip(batch["doc_id"].array, batch["text"])
                        for item, size, covered, n in block.value.leaks(text) if covered >= min_coverage * size]
                if rows:
                    yield pd.DataFrame(rows, columns=["doc_id", "item_id", "item_words", "covered_words", "n_tiles", "coverage"])

        found = docs.select("doc_id", "text").mapInPandas(compare, schema)
        result = found if result is None else result.union(found)
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those that hold a benchmark item; rows without an id are compared too, but kept."""
    leaks = stored(benchmark_leaks(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of each item that they cover."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
