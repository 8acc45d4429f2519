"""Exact sampling, repeatable splits and the laws of the generated tables."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.sampling import downsample_class, round_half_even, split_train_test
from tessera.plans import learning


def test_downsample_keeps_exact_count_independent_of_partitioning(spark, sf001):
    accounts = spark.read.parquet(os.path.join(sf001, "churn_accounts.parquet"))
    p = accounts.where("churn = 1").count()
    a = downsample_class(accounts.repartition(1), "churn", "account_id", 0.2, 7)
    b = downsample_class(accounts.repartition(5), "churn", "account_id", 0.2, 7)
    ids_a = sorted(r.account_id for r in a.collect())
    assert ids_a == sorted(r.account_id for r in b.collect())
    assert a.where("churn = 1").count() == round_half_even(p * 0.2)
    assert a.where("churn = 0").count() == accounts.where("churn = 0").count()


def test_split_is_exact_disjoint_and_repeatable(spark, sf001):
    batches = spark.read.parquet(os.path.join(sf001, "food_batches.parquet")).select("batch_id")
    one = split_train_test(batches.repartition(3), "batch_id", 0.33, 11).collect()
    two = split_train_test(batches.repartition(1), "batch_id", 0.33, 11).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, two))
    n = batches.count()
    assert len(one) == n and len({r.batch_id for r in one}) == n
    assert sum(r.split == "test" for r in one) == round_half_even(n * 0.33)


def test_split_job_share_at_every_scale(spark):
    for scale in ["sf0.001", "sf0.01", "sf0.1"]:
        d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
        rows = learning.train_test_split_job(spark, d).groupBy("split").count().collect()
        counts = {r.split: r["count"] for r in rows}
        share = counts["test"] / (counts["test"] + counts["train"])
        assert abs(share - 0.33) <= 0.01 or counts["test"] + counts["train"] < 100


def test_exact_selection_matches_sorting_by_hash(spark):
    from pyspark.sql import functions as F

    from tessera.functions.draws import hash63
    from tessera.operators.sampling import take_smallest
    # Sizes on both sides of the early stop, including repeated scores from repeated keys.
    for n, k in [(50, 17), (5000, 1234), (200000, 70001)]:
        df = spark.range(n).withColumn("key", F.col("id") % (n - 3))
        score = hash63(9, F.col("key"))
        got = sorted(r.id for r in take_smallest(df, score, "id", k).collect())
        pdf = df.withColumn("s", score).toPandas().sort_values(["s", "id"])
        assert got == sorted(pdf.id.iloc[:k].tolist())
