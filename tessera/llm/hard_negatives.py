"""Hard negatives for contrastive training: rows of other labels that score nearly as high as an anchor's positives.

Candidates lie in Parquet blocks along a Hilbert curve, so a block's vectors are
alike.  Each block has a zone map, the least and greatest value of each
dimension.  Interval arithmetic on it bounds all scores of an anchor in the
block, and only blocks that may hold a score in one of its windows are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from tessera.llm.common import stored
from tessera.operators.ordering import top_rows_per_group

SCALE = 256  # a component x counts as the whole number floor(256 x)
LARGEST = 1 << 28  # of a scaled component, so that scores of 64 dimensions fit 64 bits
BLOCK, PAGE = 1024, 16384
CURVE_BITS = 4
NONE = -(1 << 62)
_BLOCKS = "block long, size long, width long, low binary, high binary, ids binary, labels binary, anchors binary, vectors binary"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on a Hilbert curve of each row of whole numbers below ``2 ** bits``, as rows of bytes in order.

    Every bit plane, from the highest on, turns or mirrors what the lower planes
    mean; the Gray code of the result then counts along the curve.
    """
    x = cells.T.copy()
    for plane in range(bits - 1, 0, -1):
        low = (1 << plane) - 1
        for axis in x:
            mirrored = (axis >> plane & 1).astype(bool)
            swapped = np.where(mirrored, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(mirrored, low, swapped)
            axis ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros_like(x[0])
    for plane in range(bits - 1, 0, -1):
        turned ^= (x[-1] >> plane & 1) * ((1 << plane) - 1)
    x ^= turned
    planes = [x >> plane & 1 for plane in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; in floating point where that holds them all."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64) if most < 2**53 else a @ b.T


@dataclass
class Block:
    """Candidates in ascending order of id, with their zone map."""
    low: np.ndarray
    high: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    anchors: np.ndarray
    vectors: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch) -> Iterator[Block]:
        columns = [batch[c].to_pylist() for c in ("width", "low", "high", "ids", "labels", "anchors", "vectors")]
        for width, *data in zip(*columns):
            numbers = [np.frombuffer(d, np.int64 if i < 5 else np.int32) for i, d in enumerate(data)]
            yield cls(*numbers[:4], numbers[4].astype(bool), numbers[5].reshape(-1, width).astype(np.int64))


def write_blocks(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """The candidates of ``vec_id, label, embedding`` in stored blocks along the curve."""
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    fits = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST / SCALE))
    whole = (vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(F.coalesce(fits, F.lit(False)))
             .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.coalesce(is_anchor, F.lit(False)).cast("long").alias("anchor"), scaled.alias("v")))
    ends = whole.agg(F.min(F.array_min("v")), F.max(F.array_max("v"))).first()
    least, span = (ends[0], ends[1] - ends[0] + 1) if ends[0] is not None else (0, 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, flat = batch["v"].value_lengths().to_numpy(), batch["v"].flatten().to_numpy()
            v = np.zeros((len(batch), width), np.int64)  # a shorter vector ends in zeros
            v[np.arange(width) < sizes[:, None]] = flat
            keys = hilbert_keys(np.clip((v - least) * (1 << CURVE_BITS) // span, 0, (1 << CURVE_BITS) - 1), CURVE_BITS) if width else np.zeros((len(v), 1), np.uint8)
            pack = lambda rows: pa.array([r.tobytes() for r in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], batch["anchor"], pack(keys), pack(v.astype(np.int32))], ["vec_id", "label", "anchor", "key", "v"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for whole in batches:
            for begin in range(0, len(whole), BLOCK):
                part = whole.slice(begin, BLOCK).sort_by("vec_id")
                v = np.frombuffer(b"".join(part["v"].to_pylist()), np.int32).reshape(len(part), width)
                data = [v.min(0).astype(np.int64), v.max(0).astype(np.int64), *(part[c].to_numpy() for c in ("vec_id", "label", "anchor")), v]
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (number, len(part), width)] + [pa.array([d.tobytes()], pa.binary()) for d in data],
                                                 [c.split()[0] for c in _BLOCKS.split(", ")])
                number += 1

    placed = whole.mapInArrow(place, "vec_id long, label long, anchor long, key binary, v binary")
    return stored(placed.repartitionByRange("key", F.xxhash64("vec_id")).sortWithinPartitions("key").mapInArrow(build, _BLOCKS), "vector-blocks")


@dataclass
class Anchors:
    """A page of anchors, each with windows of scores, ends included, in which the best are wanted."""
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def may_score(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which anchors may have a score in a window in each block, by the blocks' zone maps."""
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        most, least = scores(up, high) + scores(down, low), scores(up, low) + scores(down, high)
        return ((most[:, :, None] >= self.low[:, None]) & (least[:, :, None] <= self.high[:, None]) & (self.low <= self.high)[:, None]).any(2)


def search(blocks: DataFrame, anchors: Anchors, same_label: bool, k: int) -> DataFrame:
    """``anchor, window, vec_id, score``: the ``k`` best rows in each window, of the anchor's label or of others."""
    shared = blocks.sparkSession.sparkContext.broadcast(anchors)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, high = (np.frombuffer(b"".join(batch[c].to_pylist()), np.int64).reshape(len(batch), -1) for c in ("low", "high"))
            wanted = np.zeros(len(batch), bool)
            for i in range(0, len(batch), 256):
                wanted[i:i + 256] = shared.value.may_score(low[i:i + 256], high[i:i + 256]).any(0)
            yield pa.RecordBatch.from_arrays([batch["block"].filter(pa.array(wanted))], ["block"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = shared.value
        windows = a.low.shape[1]
        best = np.full((len(a.ids), windows, k, 2), NONE)  # score, and id with its sign turned
        for batch in batches:
            for b in Block.read(batch):
                # What is worse than the k best so far is not wanted any more.
                now = Anchors(a.ids, a.labels, a.vectors, np.maximum(a.low, best[:, :, -1, 0]), a.high)
                reads = np.flatnonzero(now.may_score(b.low[None], b.high[None])[:, 0])
                for begin in range(0, len(reads), 512):
                    at = reads[begin:begin + 512]
                    s = scores(a.vectors[at], b.vectors)
                    allowed = ((a.labels[at, None] == b.labels) == same_label) & (a.ids[at, None] != b.ids)
                    rank = s if np.abs(s).max() < 1 << 50 else np.unique(s, return_inverse=True)[1].reshape(s.shape)
                    rank = rank * len(b.ids) - np.arange(len(b.ids))  # the smaller id first
                    for w in range(windows):
                        hit = allowed & (s >= now.low[at, w, None]) & (s <= a.high[at, w, None])
                        row = np.flatnonzero(hit.any(1))
                        ranked = np.where(hit[row], rank[row], NONE * 2)
                        top = np.argpartition(ranked, -min(k, len(b.ids)), axis=1)[:, -min(k, len(b.ids)):]
                        found = np.stack([np.take_along_axis(s[row], top, 1), -b.ids[top]], 2)
                        found[~np.take_along_axis(hit[row], top, 1)] = NONE
                        both = np.concatenate([best[at[row], w], found], 1)
                        order = np.lexsort((-both[:, :, 1], -both[:, :, 0]), axis=1)[:, :k, None]
                        best[at[row], w] = np.take_along_axis(both, order, 1)
        anchor, window, place = np.nonzero(best[:, :, :, 0] > NONE)
        columns = [a.ids[anchor], window, -best[anchor, window, place, 1], best[anchor, window, place, 0]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "window", "vec_id", "score"])

    wanted = blocks.select("block", "low", "high").mapInArrow(choose, "block long")
    found = blocks.join(wanted, "block", "left_semi").mapInArrow(score, "anchor long, window long, vec_id long, score long")
    return top_rows_per_group(found, ["anchor", "window"], [F.desc("score"), F.asc("vec_id")], k)


def anchor_pages(blocks: DataFrame, positives: int) -> Iterator[Anchors]:
    """All anchors, at most about ``PAGE`` at a time, with the score that their last positive reaches at least.

    That is known from the candidates of their own block, which are the closest on the curve.
    """
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, b in zip(batch["block"].to_pylist(), Block.read(batch)):
                mine = np.flatnonzero(b.anchors)
                if not len(mine):
                    continue
                s = np.where((b.labels[mine, None] == b.labels) & (mine[:, None] != np.arange(len(b.ids))), scores(b.vectors[mine], b.vectors), NONE)
                least = np.sort(s, 1)[:, -positives] if len(b.ids) >= positives else np.full(len(mine), NONE)
                data = [b.ids[mine], b.labels[mine], least, b.vectors[mine]]
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([len(mine)])] + [pa.array([d.tobytes()], pa.binary()) for d in data],
                                                 ["block", "size", "ids", "labels", "least", "vectors"])

    parts = stored(blocks.mapInArrow(take, "block long, size long, ids binary, labels binary, least binary, vectors binary"), "anchors")
    page: list[int] = []
    size = 0
    sizes = [*parts.select("block", "size").orderBy("block").toLocalIterator(), None]
    for row in sizes:
        if page and (row is None or size + row["size"] > PAGE):
            held = parts.where(F.col("block").between(page[0], page[-1])).toArrow()
            ids, labels, least, vectors = (np.frombuffer(b"".join(held[c].to_pylist()), np.int64) for c in ("ids", "labels", "least", "vectors"))
            yield Anchors(ids, labels, vectors.reshape(len(ids), -1), least[:, None], np.full((len(ids), 1), -NONE))
            page, size = [], 0
        if row is not None:
            page.append(row["block"])
            size += row["size"]


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95)) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` with a score of ``window`` percent of the positive's.

    Scores are inner products of components scaled to whole numbers; ties go to
    the smaller ``vec_id``.  A positive has the anchor's label and a negative
    another.  Rows without a label or a vector, with a component that is null or not
    finite, or of 2 ** 20 and more, take no part.  Anchors are searched for in pages
    against all blocks, so neither the driver nor a task holds all of them.
    """
    blocks, least, most = write_blocks(vectors, is_anchor), *window
    spark, pages = vectors.sparkSession, []
    for a in anchor_pages(blocks, positives):
        best = stored(search(blocks, a, True, positives).select("anchor", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
        table = best.toArrow()
        order = np.argsort(a.ids, kind="stable")
        row = order[np.searchsorted(a.ids[order], table["anchor"].to_numpy())]
        low, high = np.full((len(a.ids), positives), 1), np.full((len(a.ids), positives), 0)
        score, at = table["positive_score"].to_numpy(), (row, table["place"].to_numpy() - 1)
        # In two steps, as the products of large scores would not fit 64 bits.
        low[at] = score // 100 * least - -(score % 100 * least) // 100
        high[at] = score // 100 * most + score % 100 * most // 100
        found = search(blocks, Anchors(a.ids, a.labels, a.vectors, low, high), False, negatives)
        pages.append(stored(found.withColumn("place", F.col("window") + 1).join(best, ["anchor", "place"])
                            .select(F.col("anchor").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
                                    "positive_score", F.col("score").alias("negative_score")), "hard-negatives"))
    result = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for page in pages:
        result = result.unionByName(page)
    return result
