"""Property tests: number text and exact rounding against Python's correctly rounded conversion."""

import math
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import given, settings, strategies as st

from tessera.functions import numbers

finite = st.floats(min_value=-1e12, max_value=1e12, allow_nan=False, allow_infinity=False)


@settings(max_examples=5, deadline=None)
@given(st.lists(finite, min_size=1, max_size=300))
def test_fixed_text_and_rounding_match_exact_decimal(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", numbers.format_fixed("x", 2).alias("t"), numbers.round_half_even("x", 2).alias("r")).collect()
    for x, text, rounded in (tuple(r) for r in rows):
        exact = Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
        assert text == f"{exact:,.2f}" or (exact == 0 and text in ("0.00", "-0.00"))
        assert rounded == float(exact) or (rounded == 0 and float(exact) == 0)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), finite, st.just(float("nan"))), min_size=1, max_size=200))
def test_safe_ratio_never_raises(spark, values):
    df = spark.createDataFrame([(v, 0.0) for v in values], "x double, z double")
    got = [r[0] for r in df.select(numbers.ratio("x", "z")).collect()]
    assert all(g is None for g in got)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.one_of(st.none(), st.floats(-5, 5, allow_nan=False))),
                min_size=2, max_size=200))
def test_pearson_matches_numpy_where_defined(spark, pairs):
    import numpy as np
    df = spark.createDataFrame([(float(a), b) for a, b in pairs], "a double, b double")
    got = df.select(numbers.pearson("a", "b")).first()[0]
    both = [(a, b) for a, b in pairs if b is not None]
    xs = np.array([a for a, _ in both], dtype=float)
    ys = np.array([b for _, b in both], dtype=float)
    if len(both) < 2 or xs.std() == 0 or ys.std() == 0:
        assert got is None or math.isclose(got, np.corrcoef(xs, ys)[0, 1], abs_tol=1e-6)
    else:
        assert math.isclose(got, np.corrcoef(xs, ys)[0, 1], rel_tol=1e-6, abs_tol=1e-9)


close_values = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([1.0, 2.0, 2.0, 3.5]),
                         st.floats(-100, 100, allow_nan=False))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(1, 28), close_values), min_size=1, max_size=120),
       st.integers(1, 6), st.booleans())
def test_sort_positions_match_python_sort(spark, rows, parts, descending):
    import datetime as dt

    from tessera.plans import prices
    data = [(t, dt.date(2012, 1, d), 1.0, 1.0, 1.0, c, 1, 1.0) for t, d, c in rows]
    schema = ("ticker string, bar_date date, open double, high double, low double, close double, "
              "volume bigint, adj_close double")
    bars = spark.createDataFrame(data, schema).repartition(parts)
    got = [(r.position, r.ticker, r.bar_date, r.close)
           for r in prices.sorted_by_close(bars, descending).orderBy("position").collect()]

    def close_key(c):
        # Spark orders null lowest ascending and NaN above every number.
        rank = 0 if c is None else (2 if math.isnan(c) else 1)
        return (rank, 0.0 if rank != 1 else c)

    def key(r):
        ck = close_key(r[2])
        if descending:
            ck = (-ck[0], -ck[1])
        return (ck, r[0], r[1])

    want = sorted(((t, dt.date(2012, 1, d), c) for t, d, c in rows), key=key)
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    for (_, t, d, c), (wt, wd, wc) in zip(got, want):
        assert (t, d) == (wt, wd) and ((c is None and wc is None) or c == wc or (math.isnan(c) and math.isnan(wc)))
