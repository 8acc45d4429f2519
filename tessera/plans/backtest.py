"""A moving-average trading rule on each ticker's history, against holding the ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.sources.tables import read_table

MARGIN = 1.000000001  # by which the short mean must exceed the long one; equal means differ by rounding


def crossover_backtest(bars: DataFrame, short: int = 50, long: int = 200) -> DataFrame:
    """Per ticker, how often the rule buys, and what 1 grows to under it and by holding.

    The rule holds a ticker from each bar whose mean over the last ``short`` bars
    exceeds that over the last ``long`` ones to the next bar, and cash otherwise.
    Bars without a usable price don't count.  All steps share one partitioning by ticker,
    in which a ticker has one row per day.
    """
    usable = (F.col("adj_close") > 0) & (F.col("adj_close") < float("inf"))
    days = bars.select("ticker", "bar_date", F.when(usable, F.col("adj_close")).alias("price")).distinct()
    history = Window.partitionBy("ticker", F.col("price").isNull()).orderBy("bar_date", "price")
    mean = lambda n: F.avg("price").over(history.rowsBetween(1 - n, 0))
    signals = days.select("ticker", "bar_date", "price", F.row_number().over(history).alias("n"), F.lag("price").over(history).alias("before"),
                          mean(short).alias("short_mean"), mean(long).alias("long_mean"))
    on = F.col("price").isNotNull() & (F.col("n") >= long) & (F.col("short_mean") > MARGIN * F.col("long_mean"))
    held = signals.withColumn("on", on).withColumn("was_on", F.coalesce(F.lag("on").over(history), F.lit(False)))
    counts = F.col("price").isNotNull() & (F.col("n") >= long)
    growth = F.when(counts & (F.col("n") > long), F.col("price") / F.col("before"))
    enough = F.max(counts)
    return held.groupBy("ticker").agg(
        F.count_if(F.col("on") & ~F.col("was_on")).alias("n_entries"),
        F.when(enough, F.coalesce(F.product(F.when(F.col("was_on"), growth)), F.lit(1.0))).alias("rule_growth"),
        F.when(enough, F.coalesce(F.product(growth), F.lit(1.0))).alias("hold_growth"))


def crossover_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return crossover_backtest(read_table(spark, data_dir, "price_bars"))


CROSSOVER_BACKTEST_SQL = """
WITH days AS (SELECT DISTINCT ticker, bar_date, adj_close AS price FROM price_bars WHERE isfinite(adj_close) AND adj_close > 0),
means AS (
  SELECT ticker, bar_date, price, row_number() OVER w AS n,
         avg(price) OVER (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS short_mean,
         avg(price) OVER (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS long_mean
  FROM days WINDOW w AS (PARTITION BY ticker ORDER BY bar_date)),
signals AS (SELECT *, n >= 200 AND short_mean > 1.000000001 * long_mean AS is_on FROM means),
held AS (SELECT *, coalesce(lag(is_on) OVER w, false) AS was_on, lag(price) OVER w AS before FROM signals WINDOW w AS (PARTITION BY ticker ORDER BY bar_date)),
results AS (
  SELECT ticker, count(*) FILTER (is_on AND NOT was_on) AS n_entries,
         CASE WHEN max(n) >= 200 THEN coalesce(product(price / before) FILTER (was_on), 1) END AS rule_growth,
         CASE WHEN max(n) >= 200 THEN max_by(price, n) / max(price) FILTER (n = 200) END AS hold_growth
  FROM held GROUP BY ticker)
SELECT ticker, coalesce(n_entries, 0) AS n_entries, rule_growth, hold_growth FROM (SELECT DISTINCT ticker FROM price_bars) t LEFT JOIN results USING (ticker)
"""
