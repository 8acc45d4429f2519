"""Queries with no SQL statement of their result, checked against plain-Python computations on the same tables."""

import json
import math
import os

import numpy as np
import pandas as pd

from tessera.plans import feed, people, prices
from tessera.sources.tables import read_table


def scales():
    root = os.environ["TEST_DATA_DIR"]
    return [os.path.join(root, "sf0.01"), os.path.join(root, "odd")]


def test_approx_quartiles_land_near_exact_positions(spark):
    for d in scales():
        got = {r.ticker: r for r in prices.approx_close_quartiles_job(spark, d).collect()}
        bars = read_table(spark, d, "price_bars").toPandas().drop_duplicates(["ticker", "bar_date"])
        for ticker, g in bars.dropna(subset=["close"]).groupby("ticker"):
            closes = np.sort(g["close"].to_numpy())
            n = len(closes)
            for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
                value = getattr(got[ticker], name)
                positions = np.nonzero(closes == value)[0] + 1
                assert positions.size and np.min(np.abs(positions - math.ceil(p * n))) <= 0.01 * n + 1e-9


def _valid_texts(pdf: pd.DataFrame) -> dict:
    out = {}
    for pid, payload in zip(pdf.post_id, pdf.payload):
        try:
            obj = json.loads(payload)
        except (ValueError, TypeError):
            continue
        if isinstance(obj, dict) and isinstance(obj.get("text"), str):
            out[pid] = obj["text"]
    return out


def test_approx_distinct_hashtags_within_tolerance(spark):
    for d in scales():
        got = {r.window_start: r.approx_distinct for r in feed.approx_distinct_hashtags_job(spark, d).collect()}
        pdf = read_table(spark, d, "feed_posts").toPandas().drop_duplicates("post_id")
        texts = _valid_texts(pdf)
        received = dict(zip(pdf.post_id, pdf.received_at))
        exact = {}
        for pid, t in texts.items():
            tags = {tok.lower() for tok in t.split(" ") if tok.startswith("#")}
            if tags:
                ts = pd.Timestamp(received[pid])
                ts = ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts
                start = ts.floor("5min").to_pydatetime()
                exact.setdefault(start, set()).update(tags)
        assert set(got) == set(exact)
        for w, tags in exact.items():
            n = len(tags)
            assert abs(got[w] - n) <= (1 if n < 20 else 0.05 * n)


def test_describe_matches_pandas(spark):
    for d in scales():
        got = {r.summary: r for r in prices.describe_job(spark, d).collect()}
        pdf = read_table(spark, d, "price_bars").toPandas()
        for c in ["open", "high", "low", "close", "volume", "adj_close"]:
            s = pdf[c].dropna().astype(float)
            assert int(got["count"][c]) == len(s)
            assert math.isclose(float(got["mean"][c]), s.mean(), rel_tol=1e-9)
            assert math.isclose(float(got["stddev"][c]), s.std(ddof=1), rel_tol=1e-9)
            assert float(got["min"][c]) == s.min() and float(got["max"][c]) == s.max()
        assert int(got["count"]["ticker"]) == pdf["ticker"].notna().sum()
        assert got["min"]["ticker"] == pdf["ticker"].min() and got["mean"]["ticker"] is None


def test_people_loaders_match_python_json(spark):
    for d in scales():
        pdf = read_table(spark, d, "person_lines").toPandas()
        valid_any, valid_int = {}, {}
        for no, line in zip(pdf.line_no, pdf.line):
            try:
                obj = json.loads(line)
            except ValueError:
                continue
            if not isinstance(obj, dict):
                continue
            valid_any[no] = obj
            age = obj.get("age")
            if age is None or (isinstance(age, int) and not isinstance(age, bool) and -2**31 <= age < 2**31):
                valid_int[no] = obj
        inferred = {r.line_no: r for r in people.load_people_json_infer_job(spark, d).collect()}
        assert set(inferred) == set(valid_any)
        for no, obj in valid_any.items():
            assert (inferred[no].name, inferred[no].email, inferred[no].age) == (
                obj.get("name"), obj.get("email"), obj.get("age"))
        typed = {r.line_no: r for r in people.load_people_json_schema_job(spark, d).collect()}
        assert set(typed) == set(valid_int)
        aged = {r.line_no for r in people.people_age_lookup_job(spark, d).collect()}
        assert aged == {no for no, obj in valid_int.items() if obj.get("age") == 30}


def test_derived_ages_and_records_match_python(spark):
    for d in scales():
        base = {r.line_no: r for r in people.load_people_json_schema_job(spark, d).collect()}
        derived = {r.line_no: r for r in people.people_derived_columns_job(spark, d).collect()}
        records = {r.line_no: json.loads(r.record) for r in people.row_to_record_job(spark, d).collect()}
        assert set(derived) == set(base) == set(records)
        for no, row in base.items():
            a = row.age
            want = (a, None if a is None else 2 * a, None if a is None else a + 1, None if a is None else a / 2)
            got = derived[no]
            assert (got.age_renamed, got.double_age, got.add_one_age, got.half_age) == want
            assert records[no] == {"age": a, "name": row.name}


def test_clean_sales_merges_spellings(spark):
    from tessera.plans.clean import clean_sales

    rows = [(1, " Acme ", "Ann", 2.0), (2, "ACME", None, None), (3, "Acme", " ", float("nan")), (4, "acme  ", "Bo", float("inf")), (5, "  ", "", None), (6, None, "Cy", 4.0), (7, "ACME", "x", 3.0)]
    clean, empty = clean_sales(spark.createDataFrame(rows, "sale_id long, company string, person string, amount double"))
    assert sorted(map(tuple, clean.collect()), key=lambda r: r[0]) == [
        (1, "ACME", "Ann", 2.0), (2, "ACME", "No Name", 3.0), (3, "ACME", "No Name", 3.0), (4, "ACME", "Bo", 3.0), (6, None, "Cy", 4.0), (7, "ACME", "x", 3.0)]
    assert [r.sale_id for r in empty.collect()] == [5]


def test_backtest_equals_a_plain_loop(spark):
    import random
    from datetime import date, timedelta

    import pytest

    from tessera.plans.backtest import crossover_backtest

    draw, prices = random.Random(5), [10.0]
    for _ in range(60):
        prices.append(prices[-1] * draw.choice([0.9, 1.0, 1.12]))
    rows = [("a", date(2020, 1, 1) + timedelta(i), p) for i, p in enumerate(prices)]
    rows += rows[:9] + [("a", date(2021, 1, 1), None), ("b", date(2020, 1, 1), 1.0), ("c", date(2020, 1, 1), -1.0)]
    got = {r.ticker: tuple(r)[1:] for r in crossover_backtest(spark.createDataFrame(rows, "ticker string, bar_date date, adj_close double"), 3, 8).collect()}
    on = [i >= 7 and sum(prices[i - 2:i + 1]) / 3 > 1.000000001 * sum(prices[i - 7:i + 1]) / 8 for i in range(len(prices))]
    growth = 1.0
    for i in range(8, len(prices)):
        growth *= prices[i] / prices[i - 1] if on[i - 1] else 1
    assert got["a"] == pytest.approx((sum(b and not a for a, b in zip([False, *on], on)), growth, prices[-1] / prices[7]))
    assert got["b"] == got["c"] == (0, None, None)
