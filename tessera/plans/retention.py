"""How long viewers stay after the month of their first rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.functions.timeparts import utc_wall_clock
from tessera.sources.tables import read_table


def viewer_retention(ratings: DataFrame) -> DataFrame:
    """Per month of users' first ratings and each later month, how many of these users rated then.

    Ratings are reduced to a user's months before the shuffle, so a user costs one
    row per month, however much they rate.
    """
    at = utc_wall_clock("rated_at")
    months = ratings.select("user_id", (F.year(at) * 12 + F.month(at) - 1).alias("month")).distinct()
    users = months.groupBy("user_id").agg(F.min("month").alias("first"), F.collect_set("month").alias("months"))
    active = (users.select("first", F.explode("months").alias("month")).groupBy("first", (F.col("month") - F.col("first")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("n_active")))
    # All of a cohort's users rate in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_active"))).over(Window.partitionBy("first"))
    return (active.withColumn("n_users", size)
            .select(F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort_month"),
                    "months_since", "n_users", "n_active", (F.col("n_active") / F.col("n_users")).alias("retention")))


def viewer_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return viewer_retention(read_table(spark, data_dir, "movie_ratings"))


VIEWER_RETENTION_SQL = """
WITH months AS (SELECT DISTINCT user_id, date_trunc('month', rated_at AT TIME ZONE 'UTC')::DATE AS m FROM movie_ratings),
firsts AS (SELECT user_id, min(m) AS cohort FROM months GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS n_users FROM firsts GROUP BY 1)
SELECT cohort AS cohort_month, CAST(date_diff('month', cohort, m) AS INTEGER) AS months_since, any_value(n_users) AS n_users,
       count(*) AS n_active, count(*) / any_value(n_users) AS retention
FROM months JOIN firsts USING (user_id) JOIN sizes USING (cohort) GROUP BY 1, 2
"""
