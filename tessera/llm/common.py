"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tessera.session import fresh_folder

# Words are runs of anything but the six ASCII white-space characters.  In Python, ``bytes.split()``
# splits on exactly these and ``bytes.lower()`` lower-cases exactly A-Z.
WORD_GAP = "[ \\t-\\r]+"


def words(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda w: w != "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table once to the shared folder and read it back.

    This cuts the lineage at files that survive lost executors, and gives the
    planner the table's true size, so small tables are broadcast by its own
    size check and large ones are shuffled.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
