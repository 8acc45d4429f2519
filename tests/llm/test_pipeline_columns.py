"""Every pipeline stage over documents with extra columns whose names the operators use themselves; rows made up for the test."""

import os

import corpus_pipeline
from tessera.llm import surrogates


def test_stages_keep_clashing_columns(spark, tmp_path):
    names = ["verdict", "mix", "copies", "n_replaced", "doc", "size", "fp", "draw"]
    rows = [(i, f"text number{i} " + " ".join(f"w{i}x{j}" for j in range(30)), "en", "a" if i % 3 else None, 10) + (i,) * len(names) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} long" for n in names))
    spark.createDataFrame([(i, 1, i % 2) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, "never seen anywhere at all in these texts")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert os.path.isdir(tmp_path / "labels.parquet")
    for name, stage in corpus_pipeline.STAGES:
        got = stage(spark, docs, str(tmp_path))
        assert got.columns == docs.columns or name == "source mix" and sorted(got.columns) == sorted(docs.columns)
        kept = got.collect()
        assert all(r[n] == r.doc_id for r in kept for n in names if n != "copies" or name != "source mix"), name
        assert kept or name == "toxicity"


def test_surrogates_are_found_when_all_values_of_a_format_are_taken(spark):
    values = spark.createDataFrame([("phone", f"+1{d}") for d in range(10)], "kind string, value string")
    got = surrogates._assigned(values, b"k").collect()
    assert len({r.surrogate for r in got}) == 10 and not {r.surrogate for r in got} & {f"+1{d}" for d in range(10)}


def test_names_titles_and_national_numbers_are_found():
    # Invented people and numbers.
    text = "Robert Smith and Sarah Miller met Dr. Stone, phone 415 555 2671, in 2024 with 100 200 people. Robert left."
    assert [(k, v) for *_, k, v in surrogates.entities(text)] == [
        ("given-m", "Robert"), ("surname", "Smith"), ("given-f", "Sarah"), ("surname", "Miller"), ("surname", "Stone"), ("phone", "415 555 2671"), ("given-m", "Robert")]
