"""The corpus pipeline: from raw documents to a training mix.

Toxic documents go, one document of each near-duplicate group stays, documents
that hold benchmark items go, personal data is replaced, and the sources are
mixed to their target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm import toxicity
from tessera.llm.common import stored
from tessera.llm.decontamination import drop_contaminated
from tessera.llm.mixing import mixed_documents
from tessera.llm.simhash import drop_near_duplicates
from tessera.llm.surrogates import with_surrogates
from tessera.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity chain does not reject; it is trained on the labelled ones."""
    return toxicity.drop_toxic(docs, toxicity.train_chain(docs, read_table(spark, sf_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and secrets, and their new lengths."""
    replaced = with_surrogates(docs, key="tessera", counted=False)
    return replaced.select(*[F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the final mix, with the number of copies of each."""
    return mixed_documents(docs)


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_copies), ("benchmark decontamination", drop_benchmark_leaks),
          ("personal data", replace_personal_data), ("source mix", mix_sources)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
