"""Preparing tables for models: rescaling, sampling, splitting, profiling.

Jobs over ``intrusion_sessions``, ``churn_accounts``, ``food_batches`` and
``movie_ratings``.  Whole-table statistics are single aggregates whose one-row
result is broadcast back; row selection uses seeded hashes so it repeats
exactly on any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.operators.features import (class_balance, feature_array, normalize_plus_one, rescale_minmax,
                                        rescale_moments)
from tessera.operators.sampling import downsample_class, split_train_test
from tessera.operators.stats import numeric_profile
from tessera.sources.tables import read_table

INTRUSION_FEATURES = ["connection_minutes", "bytes_transferred", "kali_trace_used", "servers_corrupted",
                      "pages_corrupted", "wpm_typing_speed"]
CHURN_FEATURES = ["age", "total_purchase", "account_manager", "years", "num_sites"]
FOOD_FEATURES = ["a", "b", "c", "d"]
CHURN_COLUMNS = ["account_id", "churn", "total_purchase", "age", "years", "num_sites", "account_manager", "names",
                 "onboard_date", "location", "company"]


def rescale_minmax_job(spark: SparkSession, data_dir: str, column: str = "wpm_typing_speed", lo: float = 0.0,
                       hi: float = 100.0, decimals: int = 2) -> DataFrame:
    sessions = read_table(spark, data_dir, "intrusion_sessions").select("session_id", column)
    return rescale_minmax(sessions, [(column, lo, hi, decimals)]).select("session_id", F.col(column).alias("scaled"))


RESCALE_MINMAX_SQL = """
SELECT session_id,
       CASE WHEN x IS NULL THEN NULL
            ELSE CAST(format('{:.2f}', CASE WHEN mx = mn THEN 0.0 ELSE 0.0 + (x - mn) / (mx - mn) * 100.0 END) AS DOUBLE)
       END AS scaled
FROM (SELECT session_id, wpm_typing_speed AS x FROM intrusion_sessions) s,
     (SELECT min(wpm_typing_speed) AS mn, max(wpm_typing_speed) AS mx FROM intrusion_sessions) r
"""


def rescale_moments_job(spark: SparkSession, data_dir: str, target_mean: float = 10000.0) -> DataFrame:
    accounts = read_table(spark, data_dir, "churn_accounts").select("account_id", "total_purchase")
    return rescale_moments(accounts, "total_purchase", target_mean).select("account_id", "adjusted")


RESCALE_MOMENTS_SQL = """
SELECT account_id, CASE WHEN sd = 0 OR sd IS NULL THEN NULL ELSE (total_purchase - mu) / sd * (mu / 4.1) + 10000.0 END
       AS adjusted
FROM churn_accounts, (SELECT avg(total_purchase) AS mu, stddev_samp(total_purchase) AS sd FROM churn_accounts) m
"""


def normalize_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    batches = read_table(spark, data_dir, "food_batches")
    return batches.select("batch_id", normalize_plus_one(FOOD_FEATURES).alias("features"))


NORMALIZE_ROWS_SQL = """
SELECT batch_id, CASE WHEN n = 0 THEN [a + 1.0, b + 1.0, c + 1.0, d + 1.0]
                      ELSE [a / n + 1.0, b / n + 1.0, c / n + 1.0, d / n + 1.0] END AS features
FROM (SELECT batch_id, CAST(a AS DOUBLE) a, CAST(b AS DOUBLE) b, c, CAST(d AS DOUBLE) d,
             sqrt(CAST(a AS DOUBLE) * a + CAST(b AS DOUBLE) * b + c * c + CAST(d AS DOUBLE) * d) AS n
      FROM food_batches) f
"""


def downsample_class_job(spark: SparkSession, data_dir: str, ratio: float = 0.2, seed: int = 42) -> DataFrame:
    accounts = read_table(spark, data_dir, "churn_accounts")
    return downsample_class(accounts, "churn", "account_id", ratio, seed).select(*CHURN_COLUMNS)


def union_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    batches = read_table(spark, data_dir, "food_batches")
    return batches.unionByName(batches.where(F.col("spoiled") == 1))


UNION_ROWS_SQL = "SELECT * FROM food_batches UNION ALL SELECT * FROM food_batches WHERE spoiled = 1"


def class_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_balance(read_table(spark, data_dir, "food_batches"), "spoiled")


CLASS_BALANCE_SQL = """
SELECT count(*) FILTER (WHERE spoiled = 1) AS n_pos, count(*) FILTER (WHERE spoiled = 0) AS n_neg,
       CASE WHEN count(*) FILTER (WHERE spoiled IN (0, 1)) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE spoiled = 1)) / (count(*) FILTER (WHERE spoiled IN (0, 1))) END AS positive_share
FROM food_batches
"""


def assemble_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_array(read_table(spark, data_dir, "churn_accounts"), CHURN_FEATURES, "churn", "account_id")


ASSEMBLE_FEATURES_SQL = """
SELECT account_id, [CAST(age AS DOUBLE), total_purchase, CAST(account_manager AS DOUBLE), years, num_sites] AS features,
       CAST(churn AS DOUBLE) AS label
FROM churn_accounts
WHERE age IS NOT NULL AND total_purchase IS NOT NULL AND account_manager IS NOT NULL AND years IS NOT NULL
  AND num_sites IS NOT NULL
"""


def train_test_split_job(spark: SparkSession, data_dir: str, test_share: float = 0.33, seed: int = 42) -> DataFrame:
    batches = read_table(spark, data_dir, "food_batches").select("batch_id")
    return split_train_test(batches, "batch_id", test_share, seed).select("batch_id", "split")


def intrusion_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return numeric_profile(read_table(spark, data_dir, "intrusion_sessions"), INTRUSION_FEATURES)


INTRUSION_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
    f"quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM intrusion_sessions"
    for c in INTRUSION_FEATURES)


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One rating per (user, movie): the latest, the higher one on equal times.

    Exact repeats are merged first (a partial aggregate), then each pair keeps
    the greatest (rated_at, rating) and counts its distinct rows.
    """
    distinct = ratings.select("user_id", "movie_id", "rating", "rated_at").distinct()
    latest = F.max(F.struct("rated_at", "rating"))
    return distinct.groupBy("user_id", "movie_id").agg(latest.alias("l"), F.count(F.lit(1)).alias("n_ratings")) \
        .select("user_id", "movie_id", F.col("l.rating").alias("rating"), F.col("l.rated_at").alias("rated_at"),
                "n_ratings")


def latest_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_ratings(read_table(spark, data_dir, "movie_ratings"))


LATEST_RATINGS_SQL = """
SELECT user_id, movie_id, arg_max(rating, struct_pack(t := rated_at, r := rating)) AS rating, max(rated_at) AS rated_at,
       count(*) AS n_ratings
FROM (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM movie_ratings) d
GROUP BY user_id, movie_id
"""


def churn_csv_round_trip(spark: SparkSession, accounts: DataFrame, folder: str) -> DataFrame:
    """Write the accounts as a CSV folder (header, id as a plain first column) and read it back.

    Addresses hold newlines, so the read lets quoted fields span lines; the
    original schema is applied on the way back, and timestamps keep microseconds.
    """
    from tessera.sources.csv import csv_round_trip

    ordered = accounts.select("account_id", *[c for c in accounts.columns if c != "account_id"])
    return csv_round_trip(spark, ordered, folder, multiline=True)


def write_csv_with_index_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    from tessera.session import fresh_folder

    accounts = read_table(spark, data_dir, "churn_accounts")
    return churn_csv_round_trip(spark, accounts, folder or fresh_folder(spark, "churn-accounts-csv"))


WRITE_CSV_WITH_INDEX_SQL = """
SELECT account_id, names, age, total_purchase, account_manager, years, num_sites, onboard_date, location, company, churn
FROM churn_accounts
"""
