"""Collocations against a plain count of every phrase, on texts made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import filters, phrases


def plain(rows, least, top):
    count, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            found = [w for w in re.split("[ \t]+", piece) if w]
            total[lang] += len(found)
            count.update((lang, *found[i:i + n]) for n in (1, 2, 3, 4) for i in range(len(found) - n + 1))
    out = []
    for (lang, *p), a in count.items():
        if len(p) > 1 and a >= least:
            cuts = [(2_000_000 * a // (count[lang, *p[:k]] + count[lang, *p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            inside = any(b * 100 >= 80 * a and b >= least and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                         for (other, *q), b in count.items() if other == lang and len(q) > len(p))
            if not inside:
                out.append((lang, -score, -a, " ".join(p).encode(), count[lang, *p[:k]], count[lang, *p[k:]], total[lang]))
    ranked = []
    for lang in total:
        mine = sorted(x for x in out if x[0] == lang)[:top]
        ranked += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (_, s, a, p, left, right, n) in enumerate(mine, 1)]
    return sorted(ranked)


def texts(seed, size):
    draw, vocabulary = random.Random(seed), ["New", "york", "City", "de", "la", "é", "ÉCOLE", "a b", "x", "y", "z", "\0", "#1"]
    rows = []
    for _ in range(size):
        parts = [draw.choice(["new york city hall", "de  la\tsol", *vocabulary]) + draw.choice([" "] * 9 + [". ", ",", "\n", "\x0b", "\t"]) for _ in range(draw.randrange(40))]
        rows.append((draw.choice(["en", "en", "en", "fr", None, "und", ""]), "".join(parts)))
    return rows + [("en", None), ("de", ""), ("xx", " .\n")]


@pytest.mark.parametrize("sample, least, top", [(1, 3, 50), (5, 4, 1000), (1000, 3, 1000)])
def test_equals_a_plain_count_whatever_the_sample_missed(spark, sample, least, top):
    rows = texts(sample, 150)
    docs = spark.createDataFrame([(i, lang, t, "x") for i, (lang, t) in enumerate(rows)], "doc_id long, lang string, text string, phrase string")
    got = phrases.collocations(docs.repartition(3), least, sample, top).collect()
    assert sorted(map(tuple, got)) == plain(rows, least, top)


def test_long_texts_are_cut_only_between_pieces(spark, monkeypatch):
    monkeypatch.setattr(phrases, "_TEXT_AT_ONCE", 10)
    monkeypatch.setattr(phrases, "_HELD", 20)
    rows = texts(9, 30) + [("en", "never a stop " * 2000)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, text string")
    assert sorted(map(tuple, phrases.collocations(docs, 3, 2, 100).collect())) == plain(rows, 3, 100)


def test_no_documents_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "doc_id long, lang string, text string")).count() == 0


def test_filter_has_every_key_and_few_others(spark):
    keys = spark.range(20000).select(F.xxhash64("id").alias("key"))
    held = filters.key_filter(keys, bits=20)
    assert held.has(np.array([r.key for r in keys.collect()], np.int64).view(np.uint64)).all()
    assert held.has(np.random.default_rng(1).integers(0, 2**63, 20000).astype(np.uint64) * np.uint64(2)).mean() < 0.05


def test_keys_are_shuffled_in_packed_rows(spark):
    # Made-up text: 700 words in turn, so there are as many phrases of each length.
    docs = spark.createDataFrame([("en", " ".join(f"w{i % 700}" for i in range(9000)))] * 4, "lang string, text string")
    keys = phrases.phrase_keys(docs, 40)
    plan = keys._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "hashpartitioning(part" in plan
    found = {r.key & (1 << 64) - 1 for r in keys.collect()}
    assert len(found) == 3 * 700 and found > {phrases.word_key("en", b"w%d" % i) >> 20 << 20 for i in range(700)}
    assert phrases.phrase_keys(docs, 60).count() == 0
