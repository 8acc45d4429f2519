"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, functions as F

from tessera.llm.common import stored


def _checksum(edges: DataFrame) -> Row:
    return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, root)`` for every node on an edge; ``root`` is the smallest node it can reach.

    Alternates two steps until nothing changes: larger neighbours move to the
    smallest known node, then smaller ones do.  The edges never grow in number,
    paths shrink by a constant factor, and each round's edges are written to
    the shared folder.  Edges with a null end and loops are ignored; an empty
    table gives an empty result.
    """
    edges = stored(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") > F.col("v"))).distinct(),
                   "component-edges")
    before, now = None, _checksum(edges)
    while now != before:
        # Each node's minimum is a partial aggregate joined back, so a node with very many
        # neighbours is never gathered in one task.  Both tables grow with the graph, so neither is broadcast.
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = (both.where(F.col("v") > F.col("u")).join(least.hint("merge"), "u")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least.hint("merge"), "u").where(F.col("v") > F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(smaller.union(least.select("u", F.col("m").alias("v"))).distinct(), "component-edges")
        before, now = now, _checksum(edges)
    roots = edges.select("v").distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots.select("v", "v"))
