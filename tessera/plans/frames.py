"""General DataFrame operations over the tables: numeric-column aggregates, map-driven
aggregates, and derived, renamed and projected columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import NumericType

from tessera.functions.numbers import present, ratio
from tessera.sources.tables import read_table

AGGREGATES = ("mean", "max", "min", "sum")


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Every numeric column, id-like columns included, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def group_aggregates(df: DataFrame, key: str) -> DataFrame:
    """Row count, and mean, max, min and sum of every numeric column per key (NaN counts as missing)."""
    cols = numeric_columns(df, (key,))
    fns = {"mean": F.avg, "max": F.max, "min": F.min, "sum": F.sum}
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [fns[a](present(F.col(c).cast("double"))).alias(f"{a}_{c}") for c in cols for a in AGGREGATES]
    return df.groupBy(key).agg(*aggs)


def group_aggregates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_aggregates(read_table(spark, data_dir, "rep_sales"), "company")


GROUP_AGGREGATES_SQL = """
SELECT company, count(*) AS n_rows,
       avg(CAST(sale_id AS DOUBLE)) AS mean_sale_id, max(CAST(sale_id AS DOUBLE)) AS max_sale_id,
       min(CAST(sale_id AS DOUBLE)) AS min_sale_id, sum(CAST(sale_id AS DOUBLE)) AS sum_sale_id,
       avg(a) AS mean_amount, max(a) AS max_amount, min(a) AS min_amount, sum(a) AS sum_amount
FROM (SELECT *, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a FROM rep_sales) s
GROUP BY company
"""


def aggregate_by_spec(df: DataFrame, spec: dict[str, str], key: str | None = None) -> DataFrame:
    """Aggregates from a column-to-function map, over the whole table or per key.

    Output columns are named ``fn(column)``, as Spark names map-driven aggregates.
    """
    grouped = df.groupBy(key) if key else df.groupBy()
    return grouped.agg(*[F.expr(f"{fn}(`{c}`)").alias(f"{fn}({c})") for c, fn in spec.items()])


# The column-to-function map that the agg_spec job applies per company.
SALES_SPEC = {"amount": "sum", "sale_id": "count", "person": "max"}


def agg_spec_job(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = read_table(spark, data_dir, "rep_sales").withColumn("amount", present("amount"))
    return aggregate_by_spec(sales, SALES_SPEC, "company")


def agg_spec_global_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same aggregates over the whole table, in one row."""
    return aggregate_by_spec(read_table(spark, data_dir, "rep_sales").withColumn("amount", present("amount")), SALES_SPEC)


AGG_SPEC_GLOBAL_SQL = """
SELECT sum(a) AS "sum(amount)", count(sale_id) AS "count(sale_id)", max(person) AS "max(person)"
FROM (SELECT *, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a FROM rep_sales) s
"""

AGG_SPEC_SQL = """
SELECT company, sum(a) AS "sum(amount)", count(sale_id) AS "count(sale_id)", max(person) AS "max(person)"
FROM (SELECT *, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a FROM rep_sales) s
GROUP BY company
"""


def daily_ranges(bars: DataFrame) -> DataFrame:
    """Per bar: the day's range and its change from open, with renamed columns."""
    return (bars.withColumn("day_range", F.col("high") - F.col("low"))
            .withColumn("change", F.col("close") - F.col("open"))
            .withColumn("change_pct", ratio(F.col("close") - F.col("open"), F.col("open")) * 100.0)
            .withColumnsRenamed({"ticker": "symbol", "bar_date": "day"})
            .select("symbol", "day", "day_range", "change", "change_pct"))


def price_daily_ranges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_ranges(read_table(spark, data_dir, "price_bars"))


PRICE_DAILY_RANGES_SQL = """
SELECT ticker AS symbol, bar_date AS day, high - low AS day_range, close - open AS change,
       CASE WHEN open = 0 THEN NULL ELSE (close - open) / open * 100.0 END AS change_pct
FROM price_bars
"""
