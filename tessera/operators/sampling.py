"""Exact, repeatable selection of rows by seeded hash.

``k_smallest_threshold`` finds the k-th smallest 63-bit score with a radix
search: each level counts rows per 16-bit digit of the remaining candidates
(at most 65,536 counts reach the driver), so the exact cut is found in four
passes without sorting or moving the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.functions.draws import hash63

_LEVELS = (47, 31, 15, 0)


def round_half_even(x: float) -> int:
    return int(round(x))


def k_smallest_threshold(df: DataFrame, score: Column, k: int) -> tuple[int, int, int] | None:
    """``(t, r, e)``: the k smallest scores are all scores below ``t`` plus ``r`` of the ``e`` rows equal to it.

    When ``r`` is 0 the cut is simply "below t" (``e`` is then not counted).
    None when the table has at most ``k`` rows.  The search stops early when
    the boundary bucket is needed whole, which on tables of fewer than about
    65,000 rows usually happens after the first level.
    """
    if k <= 0:
        return (-1, 0, 0)
    prefix, shift, need, equal = 0, 63, k, 0
    for low in _LEVELS:
        width = shift - low
        candidates = df.where(F.shiftright(score, shift) == F.lit(prefix)) if shift < 63 else df
        digit = F.shiftright(score, low).bitwiseAND(F.lit((1 << width) - 1))
        counts = candidates.groupBy(digit.alias("d")).count().orderBy("d").collect()
        below = 0
        for d, c in counts:
            if below + c >= need:
                prefix = (prefix << width) | d
                need -= below
                equal = c
                if c == need and low > 0:
                    return ((prefix + 1) << low), 0, -1
                break
            below += c
        else:
            return None
        shift = low
    return prefix, need, equal


def take_smallest(df: DataFrame, score: Column, tiebreak: str, k: int) -> DataFrame:
    """The ``k`` rows with the smallest score (ties broken by ``tiebreak``)."""
    cut = k_smallest_threshold(df, score, k)
    if cut is None:
        return df
    t, r, e = cut
    if r == 0:
        return df.where(score < F.lit(t))
    if r == e:
        return df.where(score <= F.lit(t))
    return df.where(score < F.lit(t)).unionByName(df.where(score == F.lit(t)).orderBy(tiebreak).limit(r))


def mark_smallest(df: DataFrame, score: Column, tiebreak: str, k: int, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether the row is among the ``k`` smallest scores.

    Usually every row equal to the cut is taken and the flag is one narrow
    comparison; only when rows share the cut's hash and just some of them are
    needed are those few rows ranked.
    """
    cut = k_smallest_threshold(df, score, k)
    if cut is None:
        return df.withColumn(flag, F.lit(True))
    t, r, e = cut
    s = F.lit(t)
    if r == 0:
        return df.withColumn(flag, score < s)
    if r == e:
        return df.withColumn(flag, score <= s)
    ties = (df.where(score == s)
            .withColumn("_tie", F.row_number().over(Window.partitionBy(score).orderBy(tiebreak)))
            .withColumn(flag, F.col("_tie") <= r).drop("_tie"))
    return (df.where(score < s).withColumn(flag, F.lit(True))
            .unionByName(df.where(score > s).withColumn(flag, F.lit(False)))
            .unionByName(ties))


def downsample_class(df: DataFrame, label: str, key: str, ratio: float = 0.2, seed: int = 42,
                     positive: int = 1) -> DataFrame:
    """Keep exactly round(p * ratio) of the p positive rows (half to even), and every other row.

    Which positives survive is fixed by the seed and the row key only.
    """
    pos = df.where(F.col(label) == positive)
    others = df.where(~(F.col(label) == positive) | F.col(label).isNull())
    k = round_half_even(pos.count() * ratio)
    kept = take_smallest(pos, hash63(seed, "keep", F.col(key)), key, k)
    return kept.unionByName(others)


def split_train_test(df: DataFrame, key: str, test_share: float = 0.33, seed: int = 42) -> DataFrame:
    """Add ``split`` = 'test' for exactly round(n * test_share) rows chosen by seeded hash, else 'train'."""
    k = round_half_even(df.count() * test_share)
    marked = mark_smallest(df, hash63(seed, "split", F.col(key)), key, k, "_is_test")
    return marked.withColumn("split", F.when(F.col("_is_test"), "test").otherwise("train")).drop("_is_test")
