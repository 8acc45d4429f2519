"""Column profiles: constant-size aggregates plus exact quantiles from counted values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from tessera.operators.ordering import with_running_total

PROFILE_STATS = ("n", "mean", "std", "min", "p25", "p50", "p75", "max")
QUARTILES = (0.25, 0.5, 0.75)


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = QUARTILES) -> DataFrame:
    """``(column, p, value)``: linearly interpolated quantiles of each column's non-null values.

    With sorted values v_0..v_{n-1}, quantile p lies at h = p * (n - 1) between
    v_floor(h) and v_ceil(h).  Equal values are counted first, so only distinct
    ones are sorted.  Each covers a span of positions; a broadcast of the wanted
    positions (two per column and quantile) picks out the values that hold them.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])).alias("r"))
    counted = pairs.select("r.*").where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    spans = with_running_total(counted, [F.col("column"), F.col("value")], "n", "until")
    totals = spans.groupBy("column").agg(F.min(F.col("until") - F.col("n")).alias("start"), F.sum("n").alias("n"))
    wanted = totals.select("column", "start", "n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
    h = F.col("p") * (F.col("n") - 1)
    ends = wanted.select("p", (h - F.floor(h)).alias("frac"), F.explode(F.array(
        F.struct(F.lit("lo").alias("end"), (F.col("start") + F.floor(h)).alias("at")),
        F.struct(F.lit("hi").alias("end"), (F.col("start") + F.ceil(h)).alias("at")))).alias("e")).select("p", "frac", "e.*")
    picked = spans.join(F.broadcast(ends), (F.col("at") >= F.col("until") - F.col("n")) & (F.col("at") < F.col("until")))
    lo = F.max(F.when(F.col("end") == "lo", F.col("value")))
    hi = F.max(F.when(F.col("end") == "hi", F.col("value")))
    return picked.groupBy("column", "p").agg(lo.alias("lo"), hi.alias("hi"), F.first("frac").alias("frac")).select(
        "column", "p", (F.col("lo") + F.col("frac") * (F.col("hi") - F.col("lo"))).alias("value"))


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: count, mean, sample std, extremes and interpolated quartiles.

    Count, mean, std and extremes come from one pass with partial aggregation
    (constant-size buffers); quartiles come from ``exact_quantiles``.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"std{i}"),
                 F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}")]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("n"), F.col(f"mean{i}").alias("mean"),
                     F.col(f"std{i}").alias("std"), F.col(f"min{i}").alias("min"), F.col(f"max{i}").alias("max"))
            for i, c in enumerate(columns)]
    base = one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    q = exact_quantiles(df, columns, QUARTILES).groupBy("column").pivot("p", list(QUARTILES)).agg(F.first("value"))
    q = q.select("column", *[F.col(f"`{p}`").alias(name) for p, name in zip(QUARTILES, ("p25", "p50", "p75"))])
    return base.join(q, "column", "left").select("column", "n", "mean", "std", "min", "p25", "p50", "p75", "max")
