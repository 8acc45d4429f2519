"""Frequencies of the language model against a plain count, on texts made up for the test."""

import math
import random
from collections import Counter
from zlib import crc32

import pytest

from tessera.llm import language_model


@pytest.mark.parametrize("known_words", [300_000, 10])
def test_base_scores_and_counts_equal_plain_ones(spark, monkeypatch, known_words):
    monkeypatch.setattr(language_model, "KNOWN_WORDS", known_words)
    draw = random.Random(4)
    rows = [(i, " ".join(draw.choice(["The", "the", "É", "rare%d" % draw.randrange(60), "\t", "\x0b", "a b"]) for _ in range(draw.randrange(25)))) for i in range(120)] + [(500, None), (501, "")]
    held_out = {i: crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, t in rows}
    count = Counter(w for i, found in tokens.items() if not held_out[i] for w in found)
    total = sum(count.values())
    got = language_model.scored(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert len(got) == len(rows)
    for r in got:
        found = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[r.doc_id], len(found), sum(w in count for w in found), total)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in found))


def test_no_documents_give_no_scores(spark):
    assert language_model.scored(spark.createDataFrame([], "doc_id long, text string")).count() == 0
