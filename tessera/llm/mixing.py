"""Mixing sources to target weights by Pareto order sampling.

A source whose target is r times its size gives every document floor(r) whole
copies.  The rest of the target is filled with one more copy of some documents:
each has an inclusion probability that rises with its length, and documents are
ranked by random odds divided by inclusion odds and taken in that order until
the words are used up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from tessera.llm.common import stored, word_count
from tessera.operators.ordering import with_position
from tessera.sources.tables import read_table

WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
BINS = 1 << 16
_SURE = 1 - 1e-9


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` in words.

    Sources in code point order, null last, take the weights in turn and share
    all words by them.  A target stops at ``max_copies`` times its source's
    size; what is left over is shared among the others by weight again.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.pow("size", F.lit(1.5))).alias("spread"))
    turn = F.pmod(F.col("position") - 1, F.lit(len(weights))) + 1
    ranked = stored(with_position(totals, [F.col("source").asc_nulls_last()])
                    .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int"))), "sources")
    limit, capped_before, rate = max_copies * F.col("source_size"), -1, 0.0
    while True:
        capped = F.lit(rate) * F.col("weight") >= limit
        row = ranked.agg(F.sum("source_size").alias("total"), F.sum(F.when(capped, limit).otherwise(0)).alias("held"),
                         F.sum(F.when(capped, 0.0).otherwise(F.col("weight"))).alias("open"), F.count_if(capped).alias("n")).first()
        if row.n == capped_before or not row.open:
            break
        capped_before, rate = row.n, (row.total - row.held) / row.open
    return ranked.select("source", "source_size", "spread",
                         F.least(F.lit(rate) * F.col("weight"), limit.cast("double")).alias("target"))


def _draw(docs: DataFrame, seed: int) -> Column:
    """A repeatable 64-bit random number for each document."""
    return F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"])


def _order() -> Column:
    """The Pareto rank in [0, 1): random odds over inclusion odds, squeezed by x / (1 + x)."""
    uniform = (F.shiftrightunsigned("draw", 12) + 0.5) / float(1 << 52)
    chance = F.least(F.lit(_SURE), F.col("scale") * F.sqrt("size"))
    odds = uniform / (1 - uniform) * (1 - chance)
    return F.when(chance > 0, odds / (odds + chance)).otherwise(1.0)


def _in_order() -> Column:
    """Whether a document comes no later than the last one taken of its source."""
    at = F.floor(F.col("order") * BINS)
    last = (F.col("order") < F.col("cut.order")) | ((F.col("order") == F.col("cut.order")) & (F.col("draw") <= F.col("cut.draw")))
    return (at < F.col("bin")) | ((at == F.col("bin")) & F.coalesce(last, F.lit(False)))


def mixing_plan(sized: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """One row per source: its target, whole copies, and where its sample ends.

    ``sized`` has ``source``, ``size`` and ``draw``.  The end is found from word
    sums in 65,536 rank bins, then from the documents of one bin, so no task
    ever orders a whole source.  One last document, the one nearest to the
    words still missing, closes the gap.
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = (source_targets(sized, weights, max_copies).withColumn("whole", F.floor(ratio))
             .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
             .withColumn("scale", F.when(F.col("spread") > 0, F.col("rest") / F.col("spread")).otherwise(0.0)).drop("spread"))
    rates = stored(rates, "source-rates")
    same = lambda other: sized["source"].eqNullSafe(other["source"])
    ranked = sized.join(rates, same(rates)).drop(rates["source"]).withColumn("order", _order()).where("rest > 0 and size > 0")
    by_bin = ranked.groupBy("source", F.floor(F.col("order") * BINS).alias("bin"), "rest").agg(F.sum("size").alias("in_bin"))
    running = F.sum("in_bin").over(Window.partitionBy("source").orderBy("bin"))
    ends = stored(by_bin.withColumn("until", running).where("until > rest and until - in_bin <= rest")
                  .select("source", "bin", (F.col("until") - F.col("in_bin")).alias("before")), "sample-ends")
    edge = ranked.join(ends, ranked["source"].eqNullSafe(ends["source"]) & (F.floor(F.col("order") * BINS) == ends["bin"])).drop(ends["source"])
    filled = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("order", "draw"))
    cuts = (edge.withColumn("filled", filled).where("filled <= rest").groupBy("source")
            .agg(F.max(F.struct("order", "draw")).alias("cut"), F.max("filled").alias("filled")))
    ended = ends.join(cuts, ends["source"].eqNullSafe(cuts["source"]), "left").select(ends["source"], "bin", "cut", F.coalesce("filled", "before").alias("filled"))
    plan = stored(rates.join(ended, rates["source"].eqNullSafe(ended["source"]), "left").drop(ended["source"]), "sample-cuts")
    open_rows = (sized.join(plan, same(plan)).drop(plan["source"]).withColumn("order", _order()).withColumn("gap", F.col("rest") - F.col("filled"))
                 .where(F.col("bin").isNotNull() & ~_in_order() & (F.abs(F.col("size") - F.col("gap")) < F.col("gap"))))
    last = open_rows.groupBy("source").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")).alias("off"), "draw")).alias("last"))
    return stored(plan.join(last, plan["source"].eqNullSafe(last["source"]), "left").select(plan["*"], F.col("last.draw").alias("last")), "mixing-plan")


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """Each row of ``docs`` as a struct ``doc``, and a struct ``mix``: ``size``, ``source_size``, ``target`` and ``copies``.

    ``copies`` is how often the mix holds the document, at most ``max_copies``.
    Reruns agree for the same seed.  Rows without a source form a source of
    their own; a null or empty text has size 0 and no words to take; rows that
    repeat an id and text are taken together.  Only the plan, one row per
    source, is joined to the texts.
    """
    own = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs["source"].alias("source"),
                      word_count(docs["text"]).alias("size"), _draw(docs, seed).alias("draw"))
    plan = mixing_plan(stored(own.select("source", "size", "draw"), "sizes"), weights, max_copies)
    return _copied(own, plan).select("doc", F.struct("size", "source_size", "target", "copies").alias("mix"))


def _copied(own: DataFrame, plan: DataFrame) -> DataFrame:
    more = F.coalesce(F.col("bin").isNotNull() & (_in_order() | (F.col("draw") == F.col("last"))), F.lit(False))
    return (own.join(plan, own["source"].eqNullSafe(plan["source"])).drop(plan["source"]).withColumn("order", _order())
            .withColumn("copies", F.col("whole") + (more & (F.col("size") > 0)).cast("long")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix holds, with ``copies`` as one more column (replacing one of that name)."""
    mixed = mix(docs).where("mix.copies > 0")
    return mixed.select(*[f"doc.`{c}`" for c in docs.columns if c != "copies"], F.col("mix.copies").alias("copies"))


def source_mix(docs: DataFrame) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes of it, repeats counted."""
    own = stored(docs.select("doc_id", "source", word_count(docs["text"]).alias("size"), _draw(docs, 0).alias("draw")), "sizes")
    return _copied(own, mixing_plan(own.select("source", "size", "draw"))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix with source weights 1, 2 and 3 in turn takes of every document."""
    return source_mix(read_table(spark, data_dir, "documents"))
