"""Membership filters of a fixed size for sets of any size, built by Spark and sent to tasks.

A filter never misses a member; of other keys it lets some through, so what it
picks must be counted or compared exactly afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

BUCKET_BITS = 1 << 15  # of one bitmap of bitmap_construct_agg


class KeyFilter:
    """Tells which unsigned 64-bit keys may belong to a set."""

    def __init__(self, bits: np.ndarray, shift: int):
        self.bits, self.shift = bits, shift

    def has(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> np.uint64(self.shift)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def key_filter(keys: DataFrame, bits: int = 27) -> KeyFilter:
    """A filter of ``2 ** bits`` bits (16 MB by default) with every value of the one long column of ``keys``."""
    place = F.shiftrightunsigned(F.col(keys.columns[0]), 64 - bits)
    maps = (keys.select(F.shiftright(place, 15).alias("bucket"), place.bitwiseAND(F.lit(BUCKET_BITS - 1)).alias("bit"))
            .groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("map")).toArrow())
    held = np.zeros((1 << bits) // 8, np.uint8)
    for bucket, data in zip(maps["bucket"].to_pylist(), maps["map"].to_pylist()):
        held[bucket * BUCKET_BITS // 8:(bucket + 1) * BUCKET_BITS // 8] = np.frombuffer(data, np.uint8)
    return KeyFilter(held, 64 - bits)
