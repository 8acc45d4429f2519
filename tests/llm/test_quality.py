"""Quality rules against a plain Python count, on small and odd texts made up for the test."""

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings, strategies as st

from tessera.llm.quality import quality_report

CLEAN = " ".join(f"the word{i} of thing{i} and" for i in range(12))


def expected(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
    often = Counter(runs)
    covered = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
            len(w) < 20 or 100 * len(covered) > 30 * len(w))


def counted(spark, texts):
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    rows = sorted(quality_report(df).collect(), key=lambda r: r.doc_id)
    return [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows], rows


def test_odd_texts(spark):
    texts = [None, "", " \n\t", "a", "é ü # |", "a b c d e f g h", "a b c d e f g h a b c d e f g h", "x " * 30_000,
             "same line\nsame line\n \n \nsame line\r", CLEAN, CLEAN + "\n" + CLEAN]
    counts, rows = counted(spark, texts)
    assert counts == [expected(t) for t in texts]
    assert [r.kept for r in rows] == [t == CLEAN for t in texts]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet="ab \n# ", max_size=120), min_size=1, max_size=30))
def test_counts_equal_plain_python(spark, texts):
    assert counted(spark, texts)[0] == [expected(t) for t in texts]


def test_broken_rules_are_named_and_empty_tables_pass(spark):
    df = spark.createDataFrame([(1, CLEAN + " ###" * 20), (2, "zzz%d " * 40)], "doc_id long, text string")
    broken = {r.doc_id: r.failed_rules for r in quality_report(df).collect()}
    assert "symbols" in broken[1] and "stop_words" in broken[2]
    assert quality_report(df.limit(0)).count() == 0
