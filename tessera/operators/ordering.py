"""Global positions and top-n rows without funnelling a table through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.session import shared_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number every row 1..n in a total order.

    The sort is range-partitioned across tasks, with a per-row id as the last
    key so that even a block of identical rows is split between tasks.  Each
    partition's row count is gathered (one row per partition, a bounded table
    that is broadcast) and turned into offsets, so no single task ever sees
    the whole table.  The sorted rows are checkpointed once so counts and rows
    come from the same materialisation even if an executor is lost.
    """
    shared_root(df.sparkSession)
    tagged = (df.withColumn("_tie", F.monotonically_increasing_id())
              .orderBy(*order, F.col("_tie"))
              .drop("_tie")
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    in_part = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + in_part + 1)
            .drop("_part", "_row", "_offset", "_n"))


def with_running_total(df: DataFrame, order: Sequence[Column], amount: str, name: str) -> DataFrame:
    """Add the sum of ``amount`` over all rows up to and including each one; no two rows may tie in ``order``.

    As in :func:`with_position`, rows are range-partitioned and checkpointed
    once; each partition adds up its own rows on top of those before it.
    """
    shared_root(df.sparkSession)
    parted = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    sums = parted.groupBy("_part").agg(F.sum(amount).alias("_sum"))
    before = sums.select("_part", (F.sum("_sum").over(Window.orderBy("_part")) - F.col("_sum")).alias("_before"))
    own = F.sum(amount).over(Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (parted.withColumn(name, own).join(F.broadcast(before), "_part")
            .withColumn(name, F.col("_before") + F.col(name)).drop("_part", "_before"))


def top_rows(df: DataFrame, order: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows of an order, numbered 1..n (a bounded take-ordered)."""
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_rows_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                       name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group.

    The ``row_number() <= n`` filter lets Spark apply a partial per-group limit
    before the shuffle, so a hot group sends at most ``n`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
