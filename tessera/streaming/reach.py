"""Live audience per author and hour over the message feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType, TimestampType

from tessera.functions.text import hashtags
from tessera.session import fresh_folder
from tessera.sources.feed import is_valid, parse_payloads
from tessera.streaming.sinks import WindowedVersions, latest_per_group
from tessera.streaming.sources import table_stream

MESSAGE_SCHEMA = StructType([StructField("post_id", LongType()), StructField("user_handle", StringType()), StructField("hour_start", TimestampType()),
                             StructField("n_tags", LongType()), StructField("followers", LongType())])
TOTALS_SCHEMA = StructType([StructField("user_handle", StringType()), StructField("hour_start", TimestampType()), StructField("n_messages", LongType()),
                            StructField("n_tags", LongType()), StructField("sum_followers", DecimalType(38, 0)), StructField("max_followers", LongType())])


def audience(feed: DataFrame) -> DataFrame:
    """Valid messages with their author, UTC hour, number of hashtags, and follower count where it is a whole JSON number."""
    whole = F.when(F.schema_of_variant("followers") == "BIGINT", F.try_variant_get("followers", "$", "bigint"))
    seconds = F.unix_seconds("created_at")
    return parse_payloads(feed, "post_id", "user_handle", "created_at", followers="user.followers").where(is_valid()).select(
        "post_id", "user_handle", F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))).alias("hour_start"),
        F.size(hashtags("text")).cast("long").alias("n_tags"), whole.alias("followers"))


def hourly_totals(messages: DataFrame) -> DataFrame:
    """Totals per author and hour; copies of a message are identical and count once."""
    return (messages.select(*MESSAGE_SCHEMA.fieldNames()).distinct().groupBy("user_handle", "hour_start")
            .agg(F.count(F.lit(1)).alias("n_messages"), F.sum("n_tags").alias("n_tags"),
                 F.sum(F.col("followers").cast("decimal(19,0)")).cast("decimal(38,0)").alias("sum_followers"), F.max("followers").alias("max_followers")))


@dataclass
class AuthorReach:
    """Totals that can be read while the stream runs and are corrected by messages of any lateness.

    Each batch adds its messages, a few numbers each, to their hours and then
    writes new totals for those hours only.  There is no streaming state: a
    retried batch replaces its own files, and a restart goes on from the checkpoint.
    """

    folder: str

    @property
    def messages(self) -> WindowedVersions:
        return WindowedVersions(f"{self.folder}/messages", MESSAGE_SCHEMA, "hour_start")

    @property
    def totals(self) -> WindowedVersions:
        return WindowedVersions(f"{self.folder}/totals", TOTALS_SCHEMA, "hour_start")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        held = batch.persist()
        try:
            hours = [r.bucket for r in held.select(self.messages.bucket_column().alias("bucket")).distinct().collect()]
            if hours:
                self.messages.write(held, batch_id)
                self.totals.write(hourly_totals(self.messages.read_buckets(batch.sparkSession, hours)), batch_id)
        finally:
            held.unpersist()

    def run(self, feed: DataFrame) -> None:
        self.messages.create(feed.sparkSession)
        self.totals.create(feed.sparkSession)
        query = (audience(feed).writeStream.outputMode("append").foreachBatch(self.write_batch)
                 .option("checkpointLocation", f"{self.folder}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()

    def read(self, spark: SparkSession) -> DataFrame:
        """The newest totals of every hour."""
        return latest_per_group(self.totals.read(spark), ["hour_start"]).select(*TOTALS_SCHEMA.fieldNames())


def stream_author_reach_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    reach = AuthorReach(folder or fresh_folder(spark, "author-reach"))
    reach.run(table_stream(spark, data_dir, "feed_posts"))
    return reach.read(spark)


STREAM_AUTHOR_REACH_SQL = """
SELECT user_handle, make_timestamp((epoch_us(created_at) // 3600000000) * 3600000000) AS hour_start, count(*) AS n_messages,
       CAST(sum(len(list_filter(string_split(text, ' '), lambda token: starts_with(token, '#')))) AS BIGINT) AS n_tags,
       CAST(sum(followers) AS DECIMAL(38, 0)) AS sum_followers, max(followers) AS max_followers
FROM (SELECT DISTINCT post_id, user_handle, created_at, json_extract_string(payload, '$.text') AS text,
             CASE WHEN json_type(payload, '$.user.followers') IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(json_extract_string(payload, '$.user.followers') AS BIGINT) END AS followers
      FROM feed_posts
      WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.text') = 'VARCHAR') v
GROUP BY 1, 2
"""
