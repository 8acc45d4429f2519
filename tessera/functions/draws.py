"""Repeatable random draws that do not depend on partitioning.

Each draw is a seeded 64-bit hash of (seed, purpose, row id, ...), so the
same parameters give the same values however rows are split across tasks,
and a task re-run after an executor loss reproduces its rows exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, functions as F

_TWO_53 = float(2 ** 53)


def _parts(parts) -> list[Column]:
    return [p if isinstance(p, Column) else F.lit(p) for p in parts]


def hash63(seed: int, *parts) -> Column:
    """A non-negative 63-bit hash of the seed and parts."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(int(seed)), *_parts(parts)), 1)


def uniform(seed: int, *parts) -> Column:
    """A uniform draw in (0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(int(seed)), *_parts(parts)), 11)
    return (bits.cast("double") + 0.5) / _TWO_53


def normal(seed: int, *parts) -> Column:
    """A standard normal draw (Box-Muller on two independent uniforms)."""
    u1 = uniform(seed, "bm-radius", *parts)
    u2 = uniform(seed, "bm-angle", *parts)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def integer_between(seed: int, lo: int, hi: int, *parts) -> Column:
    """A uniform integer in [lo, hi]."""
    return (F.floor(uniform(seed, *parts) * (hi - lo + 1)) + lo).cast("int")


def pick(seed: int, values: list[str], *parts) -> Column:
    """One of ``values``, uniformly."""
    idx = F.floor(uniform(seed, *parts) * len(values)).cast("int") + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)
