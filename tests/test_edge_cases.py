"""Edge cases on small hand-made rows: nulls, NaN, rounding, ties, tokens and broken input."""

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from tessera.functions import numbers, text
from tessera.plans import feed, people, prices

BAR_SCHEMA = "ticker string, bar_date date, open double, high double, low double, close double, volume bigint, adj_close double"
SALE_SCHEMA = "sale_id bigint, company string, person string, amount double"
D = dt.date


def test_negated_comparison_keeps_null_rows_out(spark):
    bars = spark.createDataFrame([("T", D(2012, 1, 3), None, 1.0, 1.0, 1.0, 1, 1.0),
                                  ("T", D(2012, 1, 4), 3.0, 1.0, 1.0, 1.0, 1, 1.0)], BAR_SCHEMA)
    kept = bars.where((F.col("close") < 2) & ~(F.col("open") < 2)).collect()
    assert [r.bar_date for r in kept] == [D(2012, 1, 4)]


def test_python_and_on_columns_is_refused(spark):
    import pytest
    with pytest.raises(Exception):
        (F.col("a") < 1) and (F.col("b") > 1)


def test_numeric_text_parsing(spark):
    df = spark.createDataFrame([("12.7",), ("1.2E7",), ("-3.9",), ("NaN",), ("abc",), (None,)], "t string")
    got = df.select(numbers.text_to_double("t").alias("d"), numbers.text_to_long("t").alias("l")).collect()
    assert [r.l for r in got] == [12, 12000000, -3, None, None, None]
    assert got[1].d == 1.2e7 and math.isnan(got[3].d) and got[4].d is None


def test_undefined_arithmetic_gives_null(spark):
    df = spark.createDataFrame([(1.0, 0, 5.0), (2.0, 0, 5.0)], "h double, v bigint, c double")
    r = df.agg(numbers.ratio(F.sum("h"), F.sum("v")).alias("r"), numbers.pearson("h", "c").alias("p"),
               F.stddev_samp(F.when(F.col("h") == 1.0, F.col("h"))).alias("s")).first()
    assert r.r is None and r.p is None and r.s is None


def test_fixed_decimal_text_rounds_exact_binary_half_even(spark):
    df = spark.createDataFrame([(1234.125,), (2.675,), (-0.001,), (None,), (float("nan"),)], "x double")
    got = [r[0] for r in df.select(numbers.format_fixed("x", 2)).collect()]
    assert got == ["1,234.12", "2.67", "-0.00", None, "NaN"]


def test_round_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(1.015,), (0.545,), (2.5,), (3.5,)], "x double")
    got = [r[0] for r in df.select(numbers.round_half_even("x", 2).alias("a")).collect()]
    assert got == [1.01, 0.55, 2.5, 3.5]
    got0 = [r[0] for r in df.select(numbers.round_half_even("x", 0)).collect()]
    assert got0 == [1.0, 1.0, 2.0, 4.0]


def test_sort_places_null_first_and_nan_last(spark):
    bars = spark.createDataFrame([("A", D(2012, 1, 3), 1.0, 1.0, 1.0, 1.0, 1, 1.0),
                                  ("B", D(2012, 1, 3), 1.0, 1.0, 1.0, float("nan"), 1, 1.0),
                                  ("C", D(2012, 1, 3), 1.0, 1.0, 1.0, None, 1, 1.0)], BAR_SCHEMA)
    asc = [r.ticker for r in prices.sorted_by_close(bars).orderBy("position").collect()]
    desc = [r.ticker for r in prices.sorted_by_close(bars, descending=True).orderBy("position").collect()]
    assert asc == ["C", "A", "B"] and desc == ["B", "A", "C"]


def test_positions_are_dense_across_many_partitions(spark):
    rows = [("T", D(2012, 1, 1) + dt.timedelta(days=i), 1.0, 1.0, 1.0, float(i % 37), 1, 1.0) for i in range(500)]
    bars = spark.createDataFrame(rows + rows[:20], BAR_SCHEMA).repartition(7)
    got = prices.sorted_by_close(bars).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 521))
    keys = [(r.close, r.ticker, r.bar_date) for r in got]
    assert keys == sorted(keys)


def test_peak_day_prefers_earlier_date_on_ties(spark):
    bars = spark.createDataFrame([("T", D(2012, 1, 5), 1.0, 9.0, 1.0, 1.0, 1, 1.0),
                                  ("T", D(2012, 1, 3), 1.0, 9.0, 1.0, 1.0, 1, 1.0),
                                  ("T", D(2012, 1, 4), 1.0, None, 1.0, 1.0, 1, 1.0),
                                  ("U", D(2012, 1, 4), 1.0, None, 1.0, 1.0, 1, 1.0)], BAR_SCHEMA)
    got = prices.peak_high_day(bars).collect()
    assert [(r.ticker, r.peak_date, r.peak_high) for r in got] == [("T", D(2012, 1, 3), 9.0)]


def test_tokens_keep_empty_strings(spark):
    df = spark.createDataFrame([("a  b ",), ("",), ("x\ty",)], "s string")
    got = [r[0] for r in df.select(text.space_tokens("s")).collect()]
    assert got == [["a", "", "b", ""], [""], ["x\ty"]]


def test_hashtags_lower_case_and_keep_punctuation(spark):
    df = spark.createDataFrame([("#A #a, # x#y",)], "s string")
    assert df.select(text.hashtags("s")).first()[0] == ["#a", "#a,", "#"]


def test_keyword_match_is_whole_word_and_case_blind(spark):
    df = spark.createDataFrame([("Go Soccer, go",), ("soccerball",), ("SOCCER",), ("no",)], "s string")
    assert [r[0] for r in df.select(text.mentions_any("s", ["soccer"])).collect()] == [True, False, True, False]


def test_people_lines_set_aside_malformed_and_out_of_range(spark):
    # Records below are made up for the test.
    lines = spark.createDataFrame([
        (1, '{"age": 30, "name": "Ann"}'), (2, '{"age": 30, "na'), (3, ""), (4, '{"age": 3000000000}'),
        (5, '{"name": " BOB ", "email": "b@example.com"}'), (6, '{"age": null, "name": "Z\\u00fc"}'),
        (7, "[1]"), (8, '{"age": 31.5}')], "line_no long, line string")
    typed, rejects = people.load_people(spark, lines, people.PEOPLE_SCHEMA)
    assert sorted(r.line_no for r in typed.collect()) == [1, 5, 6]
    assert sorted(r.line_no for r in rejects.collect()) == [2, 3, 4, 7, 8]
    inferred, bad = people.load_people(spark, lines)
    assert inferred.columns == ["line_no", "age", "email", "name"]
    rows = {r.line_no: r for r in inferred.collect()}
    assert sorted(rows) == [1, 4, 5, 6, 8] or sorted(rows) == [1, 4, 5, 6]
    assert rows[5].name == " BOB " and rows[6].name == "Zü" and rows[4].age == 3000000000


def test_records_keep_nulls(spark):
    df = spark.createDataFrame([(1, None, "A"), (2, 5, None)], "line_no long, age int, name string")
    got = {r.line_no: json.loads(r.record) for r in people.as_records(df).collect()}
    assert got == {1: {"age": None, "name": "A"}, 2: {"age": 5, "name": None}}
    assert list(json.loads(people.as_records(df).first().record)) == ["age", "name"]


def test_derived_ages(spark):
    df = spark.createDataFrame([(1, "a", 31), (2, "b", None)], "line_no long, name string, age int")
    got = people.derived_ages(df).orderBy("line_no").collect()
    assert (got[0].double_age, got[0].add_one_age, got[0].half_age) == (62, 32, 15.5)
    assert got[1].half_age is None and got[1].double_age is None


def test_profile_quartiles_interpolate_and_handle_empty_columns(spark):
    import numpy as np
    from tessera.operators.stats import numeric_profile
    rows = [(float(i % 7), None, 5.0 if i == 0 else None) for i in range(41)]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(5)
    got = {r.column: r for r in numeric_profile(df, ["a", "b", "c"]).collect()}
    values = np.array([r[0] for r in rows])
    for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
        assert math.isclose(getattr(got["a"], name), float(np.quantile(values, q)), rel_tol=1e-12)
    assert got["b"].n == 0 and got["b"].p50 is None and got["b"].mean is None
    assert got["c"].n == 1 and got["c"].p25 == got["c"].p75 == 5.0 and got["c"].std is None


def test_running_totals_cross_partitions(spark):
    from itertools import accumulate
    from tessera.operators.ordering import with_running_total
    rows = [(i, i * i % 11) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, n long").repartition(7)
    got = sorted((r.k, r.total) for r in with_running_total(df, [df.k], "n", "total").collect())
    assert got == list(zip(range(500), accumulate(n for _, n in rows)))


def test_calendar_parts_are_utc_in_any_session_zone(spark):
    from tessera.functions.timeparts import calendar_parts, format_utc
    previous = spark.conf.get("spark.sql.session.timeZone")
    # An instant inside the hour that repeats when New York leaves daylight saving.
    instant = dt.datetime(2024, 11, 3, 5, 30, 15, 999999, tzinfo=dt.timezone.utc)
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(instant,)], "t timestamp")
        parts = df.select(*[c.alias(n) for n, c in calendar_parts("t").items()], format_utc("t").alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert (parts.year, parts.month, parts.day_of_month, parts.hour) == (2024, 11, 3, 5)
    assert parts.day_of_year == 308 and parts.week_of_year == 44 and parts.s == "2024-11-03 05:30:15"


def test_author_reach_tolerates_odd_user_objects(spark):
    # Payloads below are made up for the test.
    rows = spark.createDataFrame([
        (1, "a", '{"text": "x #t", "user": {"handle": "a", "followers": 10}}'),
        (1, "a", '{"text": "x #t", "user": {"handle": "a", "followers": 10}}'),
        (2, "a", '{"text": "y", "user": "not an object"}'),
        (3, None, '{"text": "z #u #v", "user": {"followers": "many"}}'),
        (4, "b", "{broken")], "post_id long, user_handle string, payload string")
    got = {r.user_handle: r for r in feed.author_reach(rows).collect()}
    assert (got["a"].n_messages, got["a"].n_tags, got["a"].followers_reached, got["a"].max_followers) == (2, 1, 10, 10)
    assert (got[None].n_messages, got[None].n_tags, got[None].followers_reached) == (1, 2, None)
    assert "b" not in got
