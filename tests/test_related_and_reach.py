"""Small cases with known answers: drawdowns, related items, live audience, account managers.  All rows are made up for the tests."""

import json
import os
from datetime import date, datetime, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tessera.plans import churn, drawdown, related
from tessera.sources.tables import read_table


def test_drawdown_dates(spark):
    day = lambda n: date(2020, 1, n)
    fall = [("A", day(i), p) for i, p in enumerate([8.0, 10.0, 10.0, 5.0, 5.0, 9.0, 10.0, 6.0], 1)]
    rows = fall + fall[:4] + [("B", day(1), 1.0), ("B", day(2), 2.0), ("C", day(1), None), ("C", day(2), float("nan")), ("D", day(1), 4.0), ("D", day(2), 1.0)]
    got = {r.ticker: tuple(r)[1:] for r in drawdown.drawdown_report(spark.createDataFrame(rows, "ticker string, bar_date date, adj_close double")).collect()}
    assert got == {"A": (0.5, day(3), day(4), day(7)), "B": (0.0, None, None, None), "C": (None,) * 4, "D": (0.75, day(1), day(2), None)}


def test_related_hashtags_count_messages_once(spark):
    rows = [(1, "#A #b #a x"), (2, "#B, #a #c"), (3, "#b #A"), (4, "#alone"), (5, "")]
    got = [tuple(r) for r in related.related_hashtags(spark.createDataFrame(rows, "post_id long, text string")).where("tag = '#a'").orderBy("rank").collect()]
    assert got == [("#a", 1, "#b", 2), ("#a", 2, "#b,", 1), ("#a", 3, "#c", 1)]


def test_managers_do_not_depend_on_the_churn_of_incoming_customers(spark, tmp_path):
    accounts = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "churn_accounts")
    past, incoming = accounts.where(F.col("onboard_date") < "2014-01-01"), accounts.where(F.col("onboard_date") >= "2014-01-01")
    path = churn.train_churn_model(past, f"{tmp_path}/model")
    got = churn.assign_managers(incoming, path)
    assert got.count() == incoming.count() and got.where("probability IS NULL OR assign_manager <> CAST(probability > 0.5 AS INT)").count() == 0
    assert got.exceptAll(churn.assign_managers(incoming.drop("churn"), path)).count() == 0
    judged = got.join(incoming.select("account_id", F.col("churn").cast("double").alias("label")), "account_id")
    assert BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(judged) > 0.6
    assert spark.read.parquet(f"{tmp_path}/model/held-out").first()[0] > 0.6
