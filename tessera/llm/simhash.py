"""Near-duplicate documents by 64-bit SimHash fingerprints that differ in at most three bits."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm.common import stored
from tessera.llm.components import connected_components
from tessera.sources.tables import read_table

HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The fingerprint of one text as an unsigned 64-bit number.

    A-Z are lower-cased; every run of ``shingle_words`` words, repeats
    included, votes with its XXH64 hash, and a bit is set if over half the
    hashes have it.  A shorter text is one shingle; a text without words is 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = list(accumulate(len(w) + 1 for w in found))
    if len(found) <= shingle_words:
        return xxhash.xxh64_intdigest(line, HASH_SEED)
    digest = xxhash.xxh64_intdigest
    starts = [0, *ends]
    votes, total = np.zeros(64, np.int64), len(found) - shingle_words + 1
    for at in range(0, total, HASHES_AT_ONCE):
        until = min(total, at + HASHES_AT_ONCE)
        hashes = np.array([digest(line[s:e - 1], HASH_SEED) for s, e in
                           zip(starts[at:until], ends[at + shingle_words - 1:until + shingle_words - 1])], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column, as a signed 64-bit number with the same bits."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return of(text)


def flipped(value: Column, bit: Column) -> Column:
    """``value`` with one bit turned over; ``bit`` counts from the lowest."""
    return value.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit.cast("int")))


def links_within_two(prints: DataFrame) -> DataFrame:
    """Edges that connect all fingerprints at most two bits apart.

    Every fingerprint emits all variants within one bit.  Two fingerprints at
    most two bits apart share a variant, and any two that share one are that
    close.  A variant has at most 65 neighbours, so a bucket is one 64-bit set
    of turned bits, whatever the number of copies; its members form a star.
    """
    variants = prints.select("fp", F.explode(F.sequence(F.lit(-1), F.lit(63))).alias("bit"))
    own = F.col("bit") < 0
    buckets = (variants.select(F.when(own, F.col("fp")).otherwise(flipped(F.col("fp"), F.greatest("bit", F.lit(0)))).alias("variant"),
                               F.when(own, 0).otherwise(flipped(F.lit(0).cast("long"), F.greatest("bit", F.lit(0)))).alias("turned"),
                               own.cast("int").alias("own"))
               .groupBy("variant").agg(F.bit_or("turned").alias("turned"), F.max("own").alias("own"))
               .where(F.bit_count("turned") + F.col("own") > 1))
    turned = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit(F.col("turned"), i) == 1)
    members = F.concat(F.when(F.col("own") == 1, F.array("variant")).otherwise(F.array().cast("array<bigint>")),
                       F.transform(turned, lambda i: flipped(F.col("variant"), i)))
    return (buckets.select(members.alias("m")).select(F.element_at("m", 1).alias("a"), F.explode(F.slice("m", 2, 64)).alias("b")))


def links_at_three(prints: DataFrame) -> DataFrame:
    """Pairs of groups that hold fingerprints exactly three bits apart.

    One 32-bit half of such a pair differs in at most one bit.  Halves meet on
    equal values, or where the half with an odd number of ones emits its
    one-bit variants; each colliding pair is then verified on all 64 bits.
    ``prints`` has ``fp`` and ``group``; pairs inside a group are not emitted.
    The planner takes both sides for no larger than ``prints``, so a hint keeps
    them from being broadcast.
    """
    low = F.lit(0xFFFFFFFF).cast("long")
    halves = prints.select("fp", "group", F.posexplode(F.array(
        F.col("fp").bitwiseAND(low), F.shiftrightunsigned(F.col("fp"), 32))).alias("half", "value"))
    last = F.when(F.bit_count("value") % 2 == 1, 31).otherwise(-1)
    variants = halves.select(F.col("fp").alias("fp2"), F.col("group").alias("group2"), "half", "value",
                             F.explode(F.sequence(F.lit(-1), last)).alias("bit"))
    variants = variants.withColumn("value", F.when(F.col("bit") < 0, F.col("value"))
                                   .otherwise(flipped(F.col("value"), F.greatest("bit", F.lit(0)))))
    close = F.bit_count(F.col("fp").bitwiseXOR(F.col("fp2"))) == 3
    once = (F.col("bit") >= 0) | (F.col("fp") < F.col("fp2"))
    met = halves.alias("h").join(variants.hint("merge").alias("v"), (F.col("h.half") == F.col("v.half")) & (F.col("h.value") == F.col("v.value"))
                                 & (F.col("group") != F.col("group2")) & close & once)
    return met.select(F.least("group", "group2").alias("a"), F.greatest("group", "group2").alias("b")).distinct()


def fingerprint_groups(prints: DataFrame) -> DataFrame:
    """``(fp, root)`` for distinct fingerprints ``fp``: equal roots are linked by steps of three bits or fewer.

    Its tables grow with the fingerprints, so they are joined by shuffles and none passes through the driver.
    """
    near = connected_components(links_within_two(prints), "a", "b")
    grouped = stored(prints.join(near.hint("merge"), prints.fp == near.node, "left")
                     .select("fp", F.coalesce("root", "fp").alias("group")), "fingerprint-groups")
    merged = connected_components(links_at_three(grouped), "a", "b")
    return grouped.join(merged.hint("merge"), grouped.group == merged.node, "left").select("fp", F.coalesce("root", "group").alias("root"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fp`` and ``component_id``, the smallest id of its group.

    Fingerprints link at three or fewer differing bits, and links chain.  Null
    and word-free texts share fingerprint 0.  Rows with a null id get a
    component like any other but never name one; repeated rows are repeated.
    Columns other than ``doc_id`` and ``text`` are not read.
    """
    marked = stored(docs.select("doc_id", fingerprint(docs["text"], shingle_words).alias("fp")), "fingerprints")
    prints = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = stored(fingerprint_groups(prints.select("fp")).join(prints.hint("merge"), "fp"), "groups")
    first = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = groups.join(first.hint("merge"), "root").select("fp", "component_id")
    return marked.join(named.hint("merge"), "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """The documents with one row left of each near-duplicate group: the one with the smallest id.

    A row that repeats an id counts once.  Rows without an id are kept, since
    nothing tells them apart.
    """
    ranked = stored(near_duplicates(docs, shingle_words), "near-duplicates")
    later = ranked.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    repeated = (ranked.where(F.col("doc_id") == F.col("component_id")).groupBy("doc_id").agg(F.count("*").alias("n"))
                .where("n > 1").select("doc_id"))
    single = docs.join(later.union(repeated), "doc_id", "left_anti")
    return single.union(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*docs.columns)


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
