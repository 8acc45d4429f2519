"""Batch word statistics over text lines ``chat_lines(line_id, arrived_at, line)``.

Words are the line split on each single space: case matters, tabs and
punctuation stay inside words, and empty words count as ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions.text import space_tokens
from tessera.sources.tables import read_table


def line_tokens(lines: DataFrame) -> DataFrame:
    """One row per token: line_id, 1-based position, token."""
    return lines.select("line_id", F.posexplode(space_tokens("line")).alias("pos", "token")).select(
        "line_id", (F.col("pos") + 1).alias("position"), "token")


def split_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_tokens(read_table(spark, data_dir, "chat_lines"))


LINE_TOKENS_SQL = """
SELECT line_id, CAST(position AS INTEGER) AS position, token FROM (
  SELECT line_id, unnest(string_split(line, ' ')) AS token, generate_subscripts(string_split(line, ' '), 1) AS position
  FROM chat_lines) t
"""

SPLIT_TOKENS_SQL = LINE_TOKENS_SQL


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of every word; partial counts combine before the shuffle, so a hot word is cheap."""
    return lines.select(F.explode(space_tokens("line")).alias("word")).groupBy("word").count()


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_counts(read_table(spark, data_dir, "chat_lines"))


WORD_COUNT_SQL = f"SELECT token AS word, count(*) AS count FROM ({LINE_TOKENS_SQL}) t GROUP BY token"
