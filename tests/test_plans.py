"""Physical plans: filters reach the scan, scans read only needed columns, no Python in the hot path."""

from tessera.plans import feed, prices


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_are_pushed_to_the_parquet_scan(spark, sf001):
    plan = plan_text(prices.filter_and_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(close), IsNotNull(open), LessThan(close,60.0), GreaterThan(open,60.0)]" in plan


def test_aggregations_combine_before_the_shuffle(spark, sf001):
    plan = plan_text(feed.user_post_counts_job(spark, sf001))
    assert plan.count("HashAggregate") >= 2


def test_per_group_top_n_limits_before_the_shuffle(spark):
    from pyspark.sql import functions as F

    from tessera.operators.ordering import top_rows_per_group
    rows = spark.range(1000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7 % 101).alias("s"), "id")
    plan = plan_text(top_rows_per_group(rows, ["g"], [F.desc("s"), F.col("id")], 5))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_global_positions_use_no_single_partition_window_over_rows(spark, sf001):
    plan = plan_text(prices.sort_asc_job(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
