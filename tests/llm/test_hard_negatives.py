"""Hard negatives against a plain search over all pairs, on vectors made up for the test."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives as hn


def plain(rows, every):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) and abs(x) < 2**20 for x in v)]
    out = []
    for a, label, v in rows:
        if a % every:
            continue
        found = sorted((-sum(x * y for x, y in zip(v, w)), b, other) for b, other, w in rows if b != a)
        for p, positive, _ in [f for f in found if f[2] == label][:5]:
            near = [(-s, b) for s, b, other in found if other != label and -50 * p <= -100 * s <= -95 * p][:3]
            out += [(a, positive, rank, b, -p, s) for rank, (s, b) in enumerate(near, 1)]
    return sorted(out)


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, score string")


@pytest.mark.parametrize("block, page", [(1024, 16384), (7, 5)])
def test_equals_a_plain_search(spark, monkeypatch, block, page):
    monkeypatch.setattr(hn, "BLOCK", block)
    monkeypatch.setattr(hn, "PAGE", page)
    draw = random.Random(block)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i - 20, draw.randrange(3), [x + draw.gauss(0, 0.3) for x in draw.choice(centres)]) for i in range(300)]
    rows += [(1000 + i, i % 3, centres[0]) for i in range(40)]  # many ties
    rows += [(2000, None, centres[0]), (2005, 1, None), (2010, 1, [None] * 6), (2015, 1, [math.nan] * 6), (2020, 2, [math.inf] * 6), (2025, 1, centres[1][:3]), (2030, 1, []),
             (2035, 2, [3e5, 0.0, 0.0, 0.0, 0.0, 0.0]), (2040, 1, [3e5, 1.0, 0.0, 0.0, 0.0, 0.0]), (2045, 0, [2.5e5, 1.0, 0.0, 0.0, 0.0, 0.0])]
    got = hn.hard_negatives(frame(spark, rows).repartition(5), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == plain(rows, 5)


def test_no_rows_no_anchors(spark):
    assert hn.hard_negatives(frame(spark, []), F.lit(True)).count() == 0
    assert hn.hard_negatives(frame(spark, [(1, 1, [0.5])]), F.lit(False)).count() == 0


def test_neighbours_on_the_curve_touch():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    keys = hn.hilbert_keys(cells, 3)
    order = np.lexsort(keys.T[::-1])
    assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()


def test_zone_maps_bound_every_score_and_leave_blocks_out():
    draw = np.random.default_rng(2)
    a, v = draw.integers(-200, 200, (20, 8)), draw.integers(50, 60, (30, 8))
    s = a @ v.T
    for low, high in ((s.min(1), s.max(1)), (s.max(1) + 20000, s.max(1) + 30000)):
        page = hn.Anchors(np.arange(20), np.zeros(20), a, low[:, None], high[:, None])
        assert page.may_score(v.min(0)[None], v.max(0)[None])[:, 0].tolist() == [bool((low == s.min(1)).all())] * 20
