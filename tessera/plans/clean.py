"""One clean table of sales: one spelling per company, gaps filled, empty rows set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.session import fresh_folder
from tessera.sources.tables import read_table


def clean_sales(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, empty)``: the cleaned sales, and the ids of those without company, person and amount.

    Companies whose names differ in case or outer spaces only are one, under the
    most frequent spelling; ties go to the smallest.  A missing person is 'No Name', and
    a missing amount, NaN and infinity included, is the mean of those present.
    """
    company, amount = F.trim("company"), F.col("amount")
    finite = ~F.isnan(amount) & (F.abs(amount) != float("inf"))
    rows = sales.select("sale_id", F.when(company != "", company).alias("company"), F.when(F.trim("person") != "", F.col("person")).alias("person"),
                        F.when(finite, amount).alias("amount")).withColumn("key", F.lower("company"))
    missing = F.col("company").isNull() & F.col("person").isNull() & F.col("amount").isNull()
    # Spellings are counted before they are compared, so a frequent company costs one row per spelling and task.
    spellings = (rows.where("company IS NOT NULL").groupBy("key", "company").count()
                 .groupBy("key").agg(F.min(F.struct(-F.col("count"), "company")).alias("best")).select("key", F.col("best.company").alias("spelling")))
    mean = rows.agg(F.avg("amount").alias("mean"))
    clean = (rows.where(~missing).join(spellings, "key", "left").crossJoin(F.broadcast(mean))
             .select("sale_id", F.col("spelling").alias("company"), F.coalesce("person", F.lit("No Name")).alias("person"), F.coalesce("amount", "mean").alias("amount")))
    return clean, rows.where(missing).select("sale_id")


def clean_sales_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the clean sales and the ids of empty rows below ``folder``, by default a new shared one, and return the clean table."""
    folder = folder or fresh_folder(spark, "clean-sales")
    clean, empty = clean_sales(read_table(spark, data_dir, "rep_sales"))
    clean.write.parquet(f"{folder}/sales")
    empty.write.parquet(f"{folder}/empty")
    return spark.read.schema(clean.schema).parquet(f"{folder}/sales")


CLEAN_SALES_SQL = """
WITH r AS (SELECT sale_id, nullif(trim(company, ' '), '') AS company, CASE WHEN trim(person, ' ') <> '' THEN person END AS person,
                  CASE WHEN isfinite(amount) THEN amount END AS amount FROM rep_sales),
s AS (SELECT lower(company) AS key, company AS spelling, row_number() OVER (PARTITION BY lower(company) ORDER BY count(*) DESC, company) AS i
      FROM r WHERE company IS NOT NULL GROUP BY company)
SELECT sale_id, spelling AS company, coalesce(person, 'No Name') AS person, coalesce(amount, (SELECT avg(amount) FROM r)) AS amount
FROM r LEFT JOIN s ON lower(r.company) = s.key AND i = 1
WHERE r.company IS NOT NULL OR person IS NOT NULL OR amount IS NOT NULL
"""
