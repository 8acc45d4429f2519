"""Decontamination, mixing, surrogates, toxicity, language model and licences on small rows made up for the test."""

import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import decontamination, language_model, licenses, mixing, surrogates, toxicity

ITEM = " ".join(f"item{i}" for i in range(40))
PARTS = [" ".join(ITEM.split()[i:i + 10]) for i in range(0, 40, 10)]
FILLER = " ".join(f"other{i}" for i in range(30))


def test_tiles_equal_a_plain_greedy_search():
    random.seed(1)
    for _ in range(60):
        doc, item = (np.array([random.randrange(3) for _ in range(random.randrange(4, 30))]) for _ in range(2))
        free_d, free_i, plain = [True] * len(doc), [True] * len(item), 0
        while True:
            best = (0, 0, 0)
            for p in range(len(doc)):
                for q in range(len(item)):
                    n = 0
                    while p + n < len(doc) and q + n < len(item) and doc[p + n] == item[q + n] and free_d[p + n] and free_i[q + n]:
                        n += 1
                    best = max(best, (n, -p, -q))
            n, p, q = best[0], -best[1], -best[2]
            if n < 3:
                break
            free_d[p:p + n], free_i[q:q + n], plain = [False] * n, [False] * n, plain + n
        found = decontamination.tiles(doc, item, 3)
        covered = [i for p, q, n in found for i in range(q, q + n)]
        assert len(set(covered)) == len(covered) and all((doc[p:p + n] == item[q:q + n]).all() and n >= 3 for p, q, n in found)
        assert abs(len(covered) - plain) <= 3  # ties may be broken differently


def test_leaks_in_any_order(spark):
    texts = {1: f"{FILLER} {ITEM.upper()}. {FILLER}", 2: f" {FILLER} ".join(reversed(PARTS)), 3: f"{FILLER} {PARTS[0]}", 4: None, 5: "", 6: ITEM[:20]}
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()] + [(1, texts[1], "y")], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(7, ITEM), (8, None), (9, "too short"), (10, FILLER[::-1])], "item_id long, text string")
    for block_words in (10, 1_000_000):
        got = decontamination.benchmark_leaks(docs, bench, block_words=block_words).collect()
        assert sorted((r.doc_id, r.item_id, r.covered_words, r.n_tiles) for r in got) == [(1, 7, 40, 1), (1, 7, 40, 1), (2, 7, 40, 4)]
    kept = decontamination.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]
    assert decontamination.benchmark_leaks(docs.limit(0), bench).count() == 0
    assert decontamination.benchmark_leaks(docs, bench.limit(0)).count() == 0


def test_mix_reaches_targets_and_repeats(spark):
    random.seed(2)
    rows = [(i, "w " * random.randrange(1, 60), random.choice("aaaaaabbc") if i % 50 else None) for i in range(1500)]
    docs = spark.createDataFrame(rows + [(None, None, "d"), (2000, "", "d")], "doc_id long, text string, source string")
    first, again = (sorted(mixing.source_mix(d).collect(), key=str) for d in (docs, docs.repartition(5)))
    assert [(r.doc_id, r.taken) for r in first] == [(r.doc_id, r.taken) for r in again]
    total, taken, size, target = sum(r["size"] for r in first), {}, {}, {}
    for r in first:
        assert r.taken <= 3 * r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        size[r.source], target[r.source] = r.source_size, r.target
    # Weights in order: a 1, b 2, c 3, d 1, null 2; small sources stop at three times their size.
    open_rate, weights = None, {"a": 1, "b": 2, "c": 3, "d": 1, None: 2}
    capped = {s for s in size if target[s] == 3 * size[s]}
    open_rate = (total - sum(3 * size[s] for s in capped)) / sum(w for s, w in weights.items() if s not in capped)
    for s, w in weights.items():
        assert target[s] == pytest.approx(min(3 * size[s], open_rate * w)) and abs(taken[s] - target[s]) <= 2
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_surrogates_keep_type_format_and_identity(spark):
    # Invented names, numbers and credentials.
    text = ('Mr Jones wrote to Maria Lopez; Ms Lopez phoned +1 (017) 555-7713, then +1 017 555 7713. Card 4111 1111 1111 1111, '
            'IP 10.20.30.40, ann.77@mail3.example.com, token = "04dbebab91ab85687d33eeaaf9ac699e". Госпожа Петрова')
    docs = spark.createDataFrame([(1, text, 1), (2, "Frau Lopez", 1), (3, None, 1), (4, "nothing in 2024 here, v1.2.3", 1)], "doc_id long, text string, n_replaced int")
    got = {r.doc_id: r for r in surrogates.with_surrogates(docs, "key").collect()}
    new = got[1].text
    for value in ("Jones", "Lopez", "Maria", "555", "4111", "10.20.30.40", "ann.77", "04dbeb", "Петрова"):
        assert value not in new
    found = surrogates.entities(new.replace("phoned", "").replace("Card", ""))
    kinds = [k for _, _, k, _ in surrogates.entities(text)]
    assert {"surname", "given-f", "phone", "card", "ip", "email", "secret"} <= set(kinds) and found
    phones = [surrogates.canonical(k, v) for _, _, k, v in found if k == "phone"]
    assert len(phones) == 2 and len(set(phones)) == 1
    card = next(v for _, _, k, v in found if k == "card")
    assert surrogates._luhn(card.replace(" ", "")) == 0 and len(card) == 19
    assert got[2].text.split()[1] in new and got[3].text is None and got[4].text == "nothing in 2024 here, v1.2.3"
    assert surrogates.with_surrogates(docs, "key").where("doc_id = 1").first().text == new


def test_names_stay_connected_within_a_text():
    # Invented people.
    text = "Maria O'Brien-Lopez met Mr Stone. O'Brien-Lopez's friend Stone left; MARIA stayed by a stone. Stonehenge"
    assert [(kind, spelling) for _, _, kind, spelling in surrogates.entities(text)] == [
        ("given-f", "Maria"), ("surname", "O'Brien-Lopez"), ("surname", "Stone"), ("surname", "O'Brien-Lopez"), ("surname", "Stone"), ("given-f", "MARIA")]
    assert surrogates.entities("Stone and Maria are not known here") == []


def test_many_surrogates_stay_distinct(spark):
    docs = spark.createDataFrame([(i, f"Mr {''.join(chr(97 + i // 26 ** k % 26) for k in range(3)).capitalize()}son") for i in range(3000)], "doc_id long, text string")
    assert surrogates.with_surrogates(docs, "k").select("text").distinct().count() == 3000


def test_toxicity_on_held_out_rows(spark):
    random.seed(4)
    plain = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(600):
        toxic = i % 6 == 0
        bad = random.sample(["idiot", "moron", "trash", "scum", "vile" + random.choice("abcdef") * 3], 2) if toxic else []
        rows.append((i, " ".join(random.sample(plain, 40) + bad), int(toxic)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(None, None), (9000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 2] + [(i, y) for i, _, y in rows if i % 4 == 0] + [(3, None), (77777, 1)], "doc_id long, toxic int")
    chain = toxicity.train_chain(docs, labels)
    got = {r.doc.doc_id: r.verdict for r in toxicity.toxicity(docs, chain).collect()}
    held_out = [(got[i].rejected, bool(y)) for i, _, y in rows if i % 4 == 2]
    assert sum(a == b for a, b in held_out) / len(held_out) > 0.97
    assert not got[None].rejected and not got[9000].rejected
    repeated = toxicity.train_chain(docs.union(docs.where("doc_id = 1").crossJoin(docs.sparkSession.range(50)).drop("id")), labels)
    assert repeated.vocabulary == chain.vocabulary and repeated.threshold == chain.threshold
    untrained = toxicity.train_chain(docs, labels.limit(0))
    assert toxicity.toxicity(docs, untrained).where("verdict.rejected").count() == 0


def test_language_model_is_normalised_and_beats_frequencies(spark):
    random.seed(6)
    follows = {w: random.sample([f"w{i}" for i in range(40)], 3) for w in [f"w{i}" for i in range(40)]}

    def text():
        out = ["w0"]
        for _ in range(60):
            out.append(random.choice(follows[out[-1]]))
        return " ".join(out)

    unseen = next(i for i in range(1001, 1100) if crc32(str(i).encode()) % 7 == 2)
    rows = [(i, text()) for i in range(300)] + [(1000, None), (unseen, "never seen words"), (None, "W1 w2")]
    got = language_model.scored(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.held_out == (r.doc_id is not None and crc32(str(r.doc_id).encode()) % 7 == 2) for r in got)
    held_out = [r for r in got if r.held_out and r.doc_id < 300]
    assert sum(r.score for r in held_out) > 0.75 * sum(r.base_score for r in held_out)
    by_id = {r.doc_id: r for r in got}
    assert by_id[1000].n_tokens == by_id[1000].n_known == 1 and by_id[unseen].n_known == 1 and by_id[None].n_known == 3
    chances = language_model.train(np.array([[5.0, 1, 0], [0, 3, 2], [1, 1, 1]]))
    assert np.allclose((10.0 ** chances).sum(1), 1, atol=1e-4)


@pytest.mark.parametrize("known_words", [50_000, 780])
def test_words_beyond_the_frequent_ones_have_contexts_of_their_own(spark, monkeypatch, known_words):
    monkeypatch.setattr(language_model, "KNOWN_WORDS", known_words)
    random.seed(7)
    frequent = [f"f{i}" for i in range(800)]
    # Forty words in one class: the even ones stand between f1 and f2, the odd ones between f3 and f4.
    words = [f"{chr(97 + i % 20)}{i}thing" for i in range(40)]
    around = [("f1", "f2"), ("f3", "f4")]
    rows = [" ".join(random.sample(frequent, 800)) for _ in range(250)]
    rows += [" ".join(f"{around[i % 2][0]} {w} {around[i % 2][1]}" for i, w in enumerate(words)) for _ in range(150)]
    right, swapped = (" ".join(f"{around[(i + k) % 2][0]} {w} {around[(i + k) % 2][1]}" for i, w in enumerate(words)) for k in (0, 1))
    held_out = [i for i in range(1000, 1100) if crc32(str(i).encode()) % 7 == 2][:2]
    docs = spark.createDataFrame([*enumerate(rows), *zip(held_out, (right, swapped))], "doc_id long, text string")
    score = {r.doc_id: r.score for r in language_model.scored(docs).where(F.col("doc_id") >= 1000).collect()}
    assert score[held_out[0]] > score[held_out[1]] + 20


def test_licences_are_detected_and_inherited(spark):
    apache, code = licenses.TEMPLATES["Apache-2.0"][1], "int main() { return 0; }"
    wrapped = "/*\n" + "\n".join(f" * {apache[i:i + 60]}" for i in range(0, len(apache), 60)) + "\n */\n\n" + code
    rows = [("a/LICENSE", licenses.TEMPLATES["MIT"][2]), ("a/b/c/x.c", code), ("a/b/y.c", wrapped), ("z.c", code), ("a/d/COPYING.txt", licenses.TEMPLATES["GPL-3.0"][1]),
            ("a/d/e/q.c", None), ("ab/x.c", ""), (None, code), ("a/b/c/x.c", code)]
    files = spark.createDataFrame([(*r, 1) for r in rows], "path string, text string, license int")
    got = {r.path: (r.license, r.inherited_from) for r in licenses.licenses(files).collect()}
    assert got == {"a/LICENSE": ("MIT", None), "a/b/c/x.c": ("MIT", "a"), "a/b/y.c": ("Apache-2.0", None), "z.c": (None, None), "a/d/COPYING.txt": ("GPL-3.0", None),
                   "a/d/e/q.c": ("GPL-3.0", "a/d"), "ab/x.c": (None, None), None: (None, None)}
    assert licenses.licenses(files).count() == len(rows) and licenses.licenses(files.limit(0)).count() == 0
