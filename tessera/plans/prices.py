"""Daily price-bar reports per ticker.

Input is a table of daily bars ``(ticker, bar_date, open, high, low, close,
volume, adj_close)`` in which a bar may be stored twice as an identical copy.
Reports that count or average bars first reduce the table to one row per
``(ticker, bar_date)``: that aggregate combines map-side, so a heavily
repeated bar never lands whole in one task, and the per-ticker aggregates that
follow are also partial, so a ticker with a long history is not a hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions.numbers import format_fixed, pearson, ratio
from tessera.operators.ordering import top_rows, with_position
from tessera.sources.tables import read_table

PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_COLUMNS = ["ticker", "bar_date", "open", "high", "low", "close", "volume", "adj_close"]


def distinct_bars(price_bars: DataFrame) -> DataFrame:
    """One row per (ticker, bar_date); stored copies are identical, so any copy will do."""
    return price_bars.dropDuplicates(["ticker", "bar_date"])


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_bars(read_table(spark, data_dir, "price_bars"))


# --- yearly mean close (the flagship report) --------------------------------

def yearly_mean_close(bars: DataFrame) -> DataFrame:
    """Mean close per ticker and calendar year, as text with two decimals."""
    return (bars.groupBy("ticker", F.year("bar_date").alias("year"))
            .agg(format_fixed(F.avg("close"), 2).alias("mean_close")))


def yearly_mean_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_mean_close(_bars(spark, data_dir))


YEARLY_MEAN_CLOSE_SQL = """
SELECT ticker, CAST(year(bar_date) AS INTEGER) AS year,
       CASE WHEN avg(close) IS NULL THEN NULL ELSE format('{:,.2f}', avg(close)) END AS mean_close
FROM (SELECT DISTINCT * FROM price_bars) b
GROUP BY ticker, year(bar_date)
"""


# --- profiles ----------------------------------------------------------------

def describe_prices(price_bars: DataFrame) -> DataFrame:
    """Spark's text profile (count, mean, stddev, min, max) of every column but the date."""
    cols = [c for c in BAR_COLUMNS if c != "bar_date"]
    text = F.when(~F.col("summary").isin("mean", "stddev"), F.col("ticker"))  # a symbol such as NAN would read as a number
    return price_bars.describe(*cols).withColumn("ticker", text).select("summary", *cols)


def describe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_prices(read_table(spark, data_dir, "price_bars"))


SUMMARIES = ("count", "mean", "stddev", "min", "max")


def _five_stats(c: str) -> list:
    x = F.col(c)
    return [F.count(x).alias(f"{c}_count"), F.avg(x).alias(f"{c}_mean"), F.stddev_samp(x).alias(f"{c}_stddev"),
            F.min(x).alias(f"{c}_min"), F.max(x).alias(f"{c}_max")]


def describe_formatted(bars: DataFrame) -> DataFrame:
    """Per-ticker profile: prices as two-decimal text, volume as a truncated whole number.

    One partial aggregate per ticker computes all 25 statistics; the five
    summary rows are then produced by exploding a small array per ticker.
    """
    stats = bars.groupBy("ticker").agg(*[a for c in PRICE_COLUMNS + ["volume"] for a in _five_stats(c)])
    rows = []
    for s in SUMMARIES:
        fields = [F.lit(s).alias("summary")]
        fields += [format_fixed(F.col(f"{c}_{s}").cast("double"), 2).alias(c) for c in PRICE_COLUMNS]
        fields.append(F.col(f"volume_{s}").cast("double").try_cast("long").alias("volume"))
        rows.append(F.struct(*fields))
    return stats.select("ticker", F.explode(F.array(*rows)).alias("r")).select("ticker", "r.*")


def describe_formatted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_formatted(_bars(spark, data_dir))


def _fmt_sql(expr: str) -> str:
    return f"CASE WHEN ({expr}) IS NULL THEN NULL ELSE format('{{:,.2f}}', CAST({expr} AS DOUBLE)) END"


DESCRIBE_FORMATTED_SQL = "\nUNION ALL\n".join(
    f"SELECT ticker, '{s}' AS summary, "
    + ", ".join(f"{_fmt_sql(f'{fn}({c})')} AS {c}" for c in PRICE_COLUMNS)
    + f", CAST(trunc(CAST({fn}(volume) AS DOUBLE)) AS BIGINT) AS volume "
    + "FROM (SELECT DISTINCT * FROM price_bars) b GROUP BY ticker"
    for s, fn in zip(SUMMARIES, ("count", "avg", "stddev_samp", "min", "max"))
)


def close_quartiles_approx(bars: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of close per ticker from a mergeable quantile sketch.

    Rank error is at most n / accuracy, so the sketch stays small however long
    a history grows.
    """
    q = F.percentile_approx("close", [0.25, 0.5, 0.75], accuracy)
    return (bars.where(F.col("close").isNotNull()).groupBy("ticker").agg(q.alias("q"))
            .select("ticker", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")))


def approx_close_quartiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return close_quartiles_approx(_bars(spark, data_dir))


# --- per-bar and per-ticker answers -----------------------------------------

def high_volume_ratio(bars: DataFrame) -> DataFrame:
    """high / volume for every bar; null when undefined."""
    return bars.select("ticker", "bar_date", ratio(F.col("high"), F.col("volume").cast("double")).alias("hv_ratio"))


def high_volume_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_volume_ratio(_bars(spark, data_dir))


HIGH_VOLUME_RATIO_SQL = """
SELECT ticker, bar_date, CASE WHEN volume = 0 THEN NULL ELSE high / volume END AS hv_ratio
FROM (SELECT DISTINCT * FROM price_bars) b
"""


def _peak(high: str = "high", date: str = "bar_date"):
    """Aggregate giving (-high, date) of the greatest high, earliest date on ties."""
    h = F.col(high)
    return F.min(F.when(h.isNotNull(), F.struct((-h).alias("neg_high"), F.col(date).alias("day"))))


def peak_high_day(bars: DataFrame) -> DataFrame:
    """Per ticker, the day of the greatest high (earliest on ties)."""
    return (bars.groupBy("ticker").agg(_peak().alias("p")).where(F.col("p").isNotNull())
            .select("ticker", F.col("p.day").alias("peak_date"), (-F.col("p.neg_high")).alias("peak_high")))


def peak_high_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_high_day(read_table(spark, data_dir, "price_bars"))  # copies do not change a maximum


PEAK_HIGH_DAY_SQL = """
SELECT ticker, arg_max(bar_date, struct_pack(h := high, d := -epoch(bar_date))) AS peak_date, max(high) AS peak_high
FROM (SELECT DISTINCT * FROM price_bars) b WHERE high IS NOT NULL GROUP BY ticker
"""


def days_close_below(bars: DataFrame, threshold: float = 60.0) -> DataFrame:
    return bars.groupBy("ticker").agg(F.count_if(F.col("close") < F.lit(float(threshold))).alias("days_below"))


def days_close_below_job(spark: SparkSession, data_dir: str, threshold: float = 60.0) -> DataFrame:
    return days_close_below(_bars(spark, data_dir), threshold)


DAYS_CLOSE_BELOW_SQL = """
SELECT ticker, CAST(count(*) FILTER (WHERE close < 60) AS BIGINT) AS days_below
FROM (SELECT DISTINCT * FROM price_bars) b GROUP BY ticker
"""


def pct_days_high_above(bars: DataFrame, threshold: float = 80.0) -> DataFrame:
    above = F.count_if(F.col("high") > F.lit(float(threshold)))
    return bars.groupBy("ticker").agg((ratio(above, F.count(F.lit(1))) * 100.0).alias("pct_high_above"))


def pct_days_high_above_job(spark: SparkSession, data_dir: str, threshold: float = 80.0) -> DataFrame:
    return pct_days_high_above(_bars(spark, data_dir), threshold)


PCT_DAYS_HIGH_ABOVE_SQL = """
SELECT ticker, (count(*) FILTER (WHERE high > 80)) / count(*) * 100.0 AS pct_high_above
FROM (SELECT DISTINCT * FROM price_bars) b GROUP BY ticker
"""


def yearly_max_high(bars: DataFrame) -> DataFrame:
    return bars.groupBy("ticker", F.year("bar_date").alias("year")).agg(F.max("high").alias("max_high"))


def yearly_max_high_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_max_high(read_table(spark, data_dir, "price_bars"))  # copies do not change a maximum


YEARLY_MAX_HIGH_SQL = """
SELECT ticker, CAST(year(bar_date) AS INTEGER) AS year, max(high) AS max_high
FROM (SELECT DISTINCT * FROM price_bars) b GROUP BY ticker, year(bar_date)
"""


def monthly_mean_close(bars: DataFrame) -> DataFrame:
    return bars.groupBy("ticker", F.month("bar_date").alias("month")).agg(F.avg("close").alias("mean_close"))


def monthly_mean_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_mean_close(_bars(spark, data_dir))


MONTHLY_MEAN_CLOSE_SQL = """
SELECT ticker, CAST(month(bar_date) AS INTEGER) AS month, avg(close) AS mean_close
FROM (SELECT DISTINCT * FROM price_bars) b GROUP BY ticker, month(bar_date)
"""


def price_exercise_summary(bars: DataFrame, below: float = 60.0, above: float = 80.0) -> DataFrame:
    """All worksheet answers per ticker from a single aggregate pass."""
    n = F.count(F.lit(1))
    s = bars.groupBy("ticker").agg(
        n.alias("n_days"),
        F.avg("close").alias("mean_close"),
        F.max("volume").alias("max_volume"),
        F.min("volume").alias("min_volume"),
        F.count_if(F.col("close") < F.lit(float(below))).alias("days_close_below_60"),
        (ratio(F.count_if(F.col("high") > F.lit(float(above))), n) * 100.0).alias("pct_high_above_80"),
        pearson("high", "volume").alias("corr_high_volume"),
        _peak().alias("p"),
    )
    return s.select("ticker", "n_days", "mean_close", "max_volume", "min_volume", "days_close_below_60",
                    "pct_high_above_80", "corr_high_volume", F.col("p.day").alias("peak_date"))


def price_exercise_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_exercise_summary(_bars(spark, data_dir))


PRICE_EXERCISE_SUMMARY_SQL = """
SELECT ticker, count(*) AS n_days, avg(close) AS mean_close, max(volume) AS max_volume, min(volume) AS min_volume,
       CAST(count(*) FILTER (WHERE close < 60) AS BIGINT) AS days_close_below_60,
       (count(*) FILTER (WHERE high > 80)) / count(*) * 100.0 AS pct_high_above_80,
       CASE WHEN stddev_samp(high) FILTER (WHERE volume IS NOT NULL) = 0
              OR stddev_samp(CAST(volume AS DOUBLE)) FILTER (WHERE high IS NOT NULL) = 0 THEN NULL
            ELSE corr(high, CAST(volume AS DOUBLE)) END AS corr_high_volume,
       arg_max(bar_date, struct_pack(h := high, d := -epoch(bar_date))) FILTER (WHERE high IS NOT NULL) AS peak_date
FROM (SELECT DISTINCT * FROM price_bars) b GROUP BY ticker
"""


# --- filters and orderings over every stored row ------------------------------

FILTER_COLUMNS = ["ticker", "bar_date", "open", "close"]


def filter_where(price_bars: DataFrame, predicate: str = "close < 60") -> DataFrame:
    """Rows whose SQL predicate is true (unknown counts as false), projected to open and close."""
    return price_bars.where(predicate).select(*FILTER_COLUMNS)


def filter_sql_string_job(spark: SparkSession, data_dir: str, predicate: str = "close < 60") -> DataFrame:
    return filter_where(read_table(spark, data_dir, "price_bars"), predicate)


FILTER_SQL_STRING_SQL = "SELECT ticker, bar_date, open, close FROM price_bars WHERE close < 60"


def filter_low_equals(price_bars: DataFrame, v: float | None = None) -> DataFrame:
    """Rows whose low equals ``v`` exactly; by default ``v`` is the table's lowest low."""
    target = F.lit(float(v)) if v is not None else price_bars.select(F.min("low")).scalar()
    return price_bars.where(F.col("low") == target).select(*BAR_COLUMNS)


def filter_equals_job(spark: SparkSession, data_dir: str, v: float | None = None) -> DataFrame:
    return filter_low_equals(read_table(spark, data_dir, "price_bars"), v)


FILTER_EQUALS_SQL = """
SELECT ticker, bar_date, open, high, low, close, volume, adj_close FROM price_bars
WHERE low = (SELECT min(low) FROM price_bars)
"""


def filter_and_job(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = read_table(spark, data_dir, "price_bars")
    return bars.where((F.col("close") < 60) & (F.col("open") > 60)).select(*FILTER_COLUMNS)


FILTER_AND_SQL = "SELECT ticker, bar_date, open, close FROM price_bars WHERE close < 60 AND open > 60"


def filter_or_job(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = read_table(spark, data_dir, "price_bars")
    return bars.where((F.col("close") < 60) | (F.col("open") > 60)).select(*FILTER_COLUMNS)


FILTER_OR_SQL = "SELECT ticker, bar_date, open, close FROM price_bars WHERE close < 60 OR open > 60"


def filter_not_job(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = read_table(spark, data_dir, "price_bars")
    return bars.where((F.col("close") < 60) & ~(F.col("open") < 60)).select(*FILTER_COLUMNS)


FILTER_NOT_SQL = "SELECT ticker, bar_date, open, close FROM price_bars WHERE close < 60 AND NOT (open < 60)"


def sorted_by_close(price_bars: DataFrame, descending: bool = False) -> DataFrame:
    """Every row with its 1-based place by close (nulls first ascending, last descending)."""
    close = F.col("close").desc_nulls_last() if descending else F.col("close").asc_nulls_first()
    order = [close, F.col("ticker").asc(), F.col("bar_date").asc()]
    return with_position(price_bars.select("ticker", "bar_date", "close"), order).select(
        "position", "ticker", "bar_date", "close")


def sort_asc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sorted_by_close(read_table(spark, data_dir, "price_bars"))


def sort_desc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sorted_by_close(read_table(spark, data_dir, "price_bars"), descending=True)


SORT_ASC_SQL = """
SELECT row_number() OVER (ORDER BY close ASC NULLS FIRST, ticker, bar_date) AS position, ticker, bar_date, close
FROM price_bars
"""

SORT_DESC_SQL = """
SELECT row_number() OVER (ORDER BY close DESC NULLS LAST, ticker, bar_date) AS position, ticker, bar_date, close
FROM price_bars
"""


def head_rows(price_bars: DataFrame, n: int = 5) -> DataFrame:
    order = [F.col("ticker").asc(), F.col("bar_date").asc()]
    return top_rows(price_bars, order, n, "position").select(
        F.col("position").cast("long").alias("position"), *BAR_COLUMNS)


def head_rows_job(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return head_rows(read_table(spark, data_dir, "price_bars"), n)


HEAD_ROWS_SQL = """
SELECT * FROM (SELECT row_number() OVER (ORDER BY ticker, bar_date) AS position,
       ticker, bar_date, open, high, low, close, volume, adj_close FROM price_bars) t WHERE position <= 5
"""


def top_closes(bars: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("close").desc(), F.col("ticker").asc(), F.col("bar_date").asc()]
    kept = bars.where(F.col("close").isNotNull()).select("ticker", "bar_date", "close")
    return top_rows(kept, order, k, "rank").select("rank", "ticker", "bar_date", "close")


def top_k_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return top_closes(_bars(spark, data_dir), k)


TOP_K_SQL = """
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY close DESC, ticker, bar_date) AS INTEGER) AS rank,
       ticker, bar_date, close FROM (SELECT DISTINCT * FROM price_bars) b WHERE close IS NOT NULL) t
WHERE rank <= 10
"""


# --- loading price files -----------------------------------------------------

def load_price_files(spark: SparkSession, csv_folder: str, out_folder: str) -> DataFrame:
    """Load daily price CSV files (header, inferred types), drop exact repeats, write parquet.

    Inferred integer columns are widened to bigint.  The output folder is
    overwritten, so a rerun or a restart after a failure leaves exactly one
    copy of each bar.
    """
    from tessera.sources.csv import read_csv

    raw = read_csv(spark, csv_folder)
    raw.distinct().select(*BAR_COLUMNS).write.mode("overwrite").parquet(out_folder)
    return spark.read.parquet(out_folder)


# --- trends over time, per ticker --------------------------------------------

def daily_returns(bars: DataFrame) -> DataFrame:
    """Each bar with the ticker's previous close and the close-to-close return.

    The window is partitioned by ticker over de-duplicated bars, so a
    partition holds at most one row per trading day of one ticker.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("ticker").orderBy("bar_date")
    prev = F.lag("close").over(w)
    return bars.select("ticker", "bar_date", "close", prev.alias("prev_close")).withColumn(
        "daily_return", ratio(F.col("close") - F.col("prev_close"), F.col("prev_close")))


def daily_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_returns(_bars(spark, data_dir))


DAILY_RETURNS_SQL = """
SELECT ticker, bar_date, close, prev_close,
       CASE WHEN prev_close = 0 THEN NULL ELSE (close - prev_close) / prev_close END AS daily_return
FROM (SELECT ticker, bar_date, close, lag(close) OVER (PARTITION BY ticker ORDER BY bar_date) AS prev_close
      FROM (SELECT DISTINCT * FROM price_bars) b) t
"""


def monthly_close_trend(bars: DataFrame) -> DataFrame:
    """Mean close per ticker and calendar month, with the change from the calendar month before.

    Months are aggregated first (partial aggregation), so the window runs over
    one row per ticker and month.
    """
    from pyspark.sql import Window

    monthly = bars.groupBy("ticker", F.year("bar_date").alias("year"), F.month("bar_date").alias("month")).agg(
        F.avg("close").alias("mean_close"))
    w = Window.partitionBy("ticker").orderBy("year", "month")
    number = F.col("year") * 12 + F.col("month")
    prev = F.when(F.lag(number).over(w) == number - 1, F.lag("mean_close").over(w))
    return monthly.withColumn("change", F.col("mean_close") - prev).withColumn(
        "change_pct", ratio(F.col("mean_close") - prev, prev) * 100.0)


def monthly_close_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_close_trend(_bars(spark, data_dir))


MONTHLY_CLOSE_TREND_SQL = """
SELECT ticker, year, month, mean_close, mean_close - prev AS change,
       CASE WHEN prev = 0 THEN NULL ELSE (mean_close - prev) / prev * 100.0 END AS change_pct
FROM (SELECT *, CASE WHEN lag(year * 12 + month) OVER w = year * 12 + month - 1 THEN lag(mean_close) OVER w END AS prev FROM (
        SELECT ticker, CAST(year(bar_date) AS INTEGER) AS year, CAST(month(bar_date) AS INTEGER) AS month,
               avg(close) AS mean_close
        FROM (SELECT DISTINCT * FROM price_bars) b GROUP BY ALL) m
      WINDOW w AS (PARTITION BY ticker ORDER BY year, month)) t
"""
