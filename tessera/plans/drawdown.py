"""The deepest fall of each ticker from an earlier peak."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.sources.tables import read_table


def drawdown_report(bars: DataFrame) -> DataFrame:
    """Per ticker the deepest fall of ``adj_close`` from its highest value so far, with the dates of peak, trough and recovery.

    Every bar at its running peak begins a stretch that ends at the next such
    bar, which is the recovery from all falls between.  So stretches are found by
    one running window and reduced within the same partitioning; copies of a
    bar are merged first, which leaves a ticker one bar per day.  A ticker that
    never falls has no dates, and one without usable prices has nulls only.
    """
    usable = (F.col("adj_close") > 0) & (F.col("adj_close") < float("inf"))
    days = bars.select("ticker", "bar_date", F.when(usable, F.col("adj_close")).alias("price")).distinct()
    so_far = Window.partitionBy("ticker").orderBy("bar_date", "price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peaks = days.withColumn("peak", F.max("price").over(so_far))
    falls = (peaks.withColumn("peak_date", F.max(F.when(F.col("price") == F.col("peak"), F.col("bar_date"))).over(so_far))
             .withColumn("fall", 1 - F.col("price") / F.col("peak")))
    deepest = lambda date: F.struct("fall", (-F.unix_date(date)).alias("earlier"))
    stretches = falls.groupBy("ticker", "peak_date").agg(F.max_by("bar_date", deepest("bar_date")).alias("trough_date"), F.max("fall").alias("fall"))
    ended = stretches.withColumn("recovery_date", F.lead("peak_date").over(Window.partitionBy("ticker").orderBy("peak_date")))
    worst = ended.groupBy("ticker").agg(F.max_by(F.struct("fall", "peak_date", "trough_date", "recovery_date"), deepest("trough_date")).alias("worst"))
    dates = [F.when(F.col("worst.fall") > 0, F.col(f"worst.{c}")).alias(c) for c in ("peak_date", "trough_date", "recovery_date")]
    return worst.select("ticker", F.col("worst.fall").alias("max_drawdown"), *dates)


def drawdown_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drawdown_report(read_table(spark, data_dir, "price_bars"))


DRAWDOWN_REPORT_SQL = """
WITH days AS (SELECT DISTINCT ticker, bar_date, adj_close AS price FROM price_bars WHERE isfinite(adj_close) AND adj_close > 0),
falls AS (
  SELECT ticker, bar_date, peak, 1 - price / peak AS fall
  FROM (SELECT *, max(price) OVER (PARTITION BY ticker ORDER BY bar_date) AS peak FROM days) p),
worst AS (
  SELECT ticker, fall, min(bar_date) AS trough, arg_min(peak, bar_date) AS peak
  FROM falls JOIN (SELECT ticker, max(fall) AS fall FROM falls GROUP BY ticker) m USING (ticker, fall) GROUP BY ticker, fall)
SELECT t.ticker, w.fall AS max_drawdown,
       max(d.bar_date) FILTER (w.fall > 0 AND d.bar_date < w.trough AND d.price = w.peak) AS peak_date,
       CASE WHEN w.fall > 0 THEN w.trough END AS trough_date,
       min(d.bar_date) FILTER (w.fall > 0 AND d.bar_date > w.trough AND d.price >= w.peak) AS recovery_date
FROM (SELECT DISTINCT ticker FROM price_bars) t LEFT JOIN worst w ON w.ticker = t.ticker LEFT JOIN days d ON d.ticker = t.ticker
GROUP BY t.ticker, w.fall, w.trough
"""
