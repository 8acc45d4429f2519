"""Batch reports over the message feed: texts, hashtags, authors and times.

``feed_posts(post_id, created_at, received_at, user_handle, lang, payload)``
holds raw JSON payloads.  A message counts once per post_id and only when its
payload is a JSON object with a text.  A hashtag is a space-separated token
starting with '#', lower-cased, punctuation kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions.text import hashtag, hashtags, is_hashtag, space_tokens
from tessera.functions.timeparts import calendar_parts, format_utc
from tessera.operators.ordering import top_rows
from tessera.sources.feed import is_valid, parse_payloads, valid_messages
from tessera.sources.tables import read_table


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_posts")


VALID_MESSAGES_SQL = """
SELECT DISTINCT post_id, created_at, received_at, user_handle, lang, json_extract_string(payload, '$.text') AS text
FROM feed_posts
WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.text') = 'VARCHAR'
"""


def json_extract_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_messages(_feed(spark, data_dir)).select("post_id", "text")


JSON_EXTRACT_TEXT_SQL = f"SELECT post_id, text FROM ({VALID_MESSAGES_SQL}) v"


def message_hashtags(messages: DataFrame) -> DataFrame:
    """One row per hashtag occurrence: post_id, 1-based token position, tag."""
    tokens = messages.select("post_id", F.posexplode(space_tokens("text")).alias("pos", "token"))
    return tokens.where(is_hashtag(F.col("token"))).select(
        "post_id", (F.col("pos") + 1).alias("position"), hashtag(F.col("token")).alias("tag"))


def extract_hashtags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_hashtags(valid_messages(_feed(spark, data_dir)))


HASHTAG_OCCURRENCES_SQL = f"""
SELECT post_id, CAST(position AS INTEGER) AS position, lower(token) AS tag FROM (
  SELECT post_id, unnest(string_split(text, ' ')) AS token, generate_subscripts(string_split(text, ' '), 1) AS position
  FROM ({VALID_MESSAGES_SQL}) v) t
WHERE starts_with(token, '#')
"""

EXTRACT_HASHTAGS_SQL = HASHTAG_OCCURRENCES_SQL


def tag_counts(messages: DataFrame) -> DataFrame:
    """Total occurrences per tag; the count combines map-side before the shuffle."""
    return messages.select(F.explode(hashtags("text")).alias("tag")).groupBy("tag").count()


def hashtag_leaderboard(messages: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("count").desc(), F.col("tag").asc()]
    return top_rows(tag_counts(messages), order, n, "rank").select("rank", "tag", "count")


def hashtag_leaderboard_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return hashtag_leaderboard(valid_messages(_feed(spark, data_dir)), n)


HASHTAG_LEADERBOARD_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, tag) AS INTEGER) AS rank, tag, count(*) AS count
  FROM ({HASHTAG_OCCURRENCES_SQL}) h GROUP BY tag) r
WHERE rank <= 10
"""


def distinct_tags_per_interval(messages: DataFrame, interval: str = "5 minutes", rsd: float = 0.01) -> DataFrame:
    """Approximate distinct hashtags per arrival-time interval (HyperLogLog++ sketches).

    Sketches merge map-side, so the shuffle carries one small sketch per task
    and interval regardless of how many tags an interval holds.
    """
    tags = messages.select(F.window("received_at", interval).start.alias("window_start"),
                           F.explode(hashtags("text")).alias("tag"))
    return tags.groupBy("window_start").agg(F.approx_count_distinct("tag", rsd).alias("approx_distinct"))


def approx_distinct_hashtags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_tags_per_interval(valid_messages(_feed(spark, data_dir), "received_at"))


def user_post_counts(messages: DataFrame) -> DataFrame:
    """Valid messages and hashtag occurrences per author (null authors form one group)."""
    return messages.groupBy("user_handle").agg(F.count(F.lit(1)).alias("n_messages"),
                                               F.sum(F.size(hashtags("text"))).cast("long").alias("n_tags"))


def user_post_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_post_counts(valid_messages(_feed(spark, data_dir), "user_handle"))


USER_POST_COUNTS_SQL = f"""
SELECT v.user_handle, count(*) AS n_messages, CAST(coalesce(sum(t.n), 0) AS BIGINT) AS n_tags
FROM ({VALID_MESSAGES_SQL}) v
LEFT JOIN (SELECT post_id, count(*) AS n FROM ({HASHTAG_OCCURRENCES_SQL}) h GROUP BY post_id) t USING (post_id)
GROUP BY v.user_handle
"""


def distinct_posts(feed: DataFrame, *columns: str) -> DataFrame:
    return feed.select("post_id", *columns).dropDuplicates(["post_id"])


def date_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = distinct_posts(_feed(spark, data_dir), "created_at")
    parts = calendar_parts("created_at")
    return posts.select("post_id", "created_at", *[c.alias(n) for n, c in parts.items()])


DATE_PARTS_SQL = """
SELECT post_id, created_at, CAST(year(u) AS INTEGER) AS year, CAST(month(u) AS INTEGER) AS month,
       CAST(day(u) AS INTEGER) AS day_of_month, CAST(dayofyear(u) AS INTEGER) AS day_of_year,
       CAST(weekofyear(u) AS INTEGER) AS week_of_year, CAST(hour(u) AS INTEGER) AS hour
FROM (SELECT DISTINCT post_id, created_at, timezone('UTC', created_at) AS u FROM feed_posts) p
"""


def date_format_text_job(spark: SparkSession, data_dir: str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    posts = distinct_posts(_feed(spark, data_dir), "created_at")
    return posts.select("post_id", format_utc("created_at", pattern).alias("created_text"))


DATE_FORMAT_TEXT_SQL = """
SELECT DISTINCT post_id, strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S') AS created_text FROM feed_posts
"""


def windowed_tag_counts(messages: DataFrame, length: str = "20 seconds", slide: str = "10 seconds") -> DataFrame:
    """Hashtag occurrences per sliding arrival-time window (a partial aggregate)."""
    tags = messages.select(F.window("received_at", length, slide).alias("w"), F.explode(hashtags("text")).alias("tag"))
    return tags.groupBy(F.col("w.start").alias("window_start"), "tag").count()


def hashtag_trending(messages: DataFrame, n: int = 10, length: str = "20 seconds", slide_seconds: int = 10) -> DataFrame:
    """Per window, the ``n`` tags whose count grew most against the window one slide earlier; others are left out.

    The earlier window is matched by an equi-join on (tag, window start), so the
    work is one join of the count table with itself, never pairs of rows; a tag
    absent from the earlier window counts as 0 there.  Ties go to the smaller tag.
    """
    from tessera.operators.ordering import top_rows_per_group

    counts = windowed_tag_counts(messages, length, f"{slide_seconds} seconds")
    earlier = counts.select(F.col("tag"), (F.col("window_start") + F.expr(f"INTERVAL {slide_seconds} SECONDS"))
                            .alias("window_start"), F.col("count").alias("previous_count"))
    joined = counts.join(earlier, ["window_start", "tag"], "left").withColumn(
        "previous_count", F.coalesce(F.col("previous_count"), F.lit(0).cast("long")))
    growth = joined.withColumn("growth", F.col("count") - F.col("previous_count"))
    order = [F.col("growth").desc(), F.col("tag").asc()]
    return top_rows_per_group(growth.where("growth > 0"), ["window_start"], order, n).select(
        "window_start", "rank", "tag", "count", "previous_count", "growth")


def hashtag_trending_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return hashtag_trending(valid_messages(_feed(spark, data_dir), "received_at"), n)


_WINDOW_TAG_COUNTS_SQL = f"""
SELECT make_timestamp(((epoch_ms(received_at) // 10000 - k) * 10000) * 1000) AS window_start, lower(token) AS tag,
       count(*) AS count
FROM ({VALID_MESSAGES_SQL}) v, unnest(string_split(text, ' ')) AS u(token), (VALUES (0), (1)) AS s(k)
WHERE starts_with(token, '#')
GROUP BY 1, 2
"""

HASHTAG_TRENDING_SQL = f"""
SELECT window_start, rank, tag, count, previous_count, growth FROM (
  SELECT c.window_start, c.tag, c.count, coalesce(p.count, 0) AS previous_count,
         c.count - coalesce(p.count, 0) AS growth,
         CAST(row_number() OVER (PARTITION BY c.window_start
                                 ORDER BY c.count - coalesce(p.count, 0) DESC, c.tag) AS INTEGER) AS rank
  FROM ({_WINDOW_TAG_COUNTS_SQL}) c
  LEFT JOIN ({_WINDOW_TAG_COUNTS_SQL}) p ON p.tag = c.tag AND p.window_start + INTERVAL 10 SECOND = c.window_start
  WHERE c.count > coalesce(p.count, 0)) t
WHERE rank <= 10
"""


def author_reach(feed: DataFrame) -> DataFrame:
    """Per author: valid messages, hashtag occurrences, and followers reached.

    ``followers_reached`` sums each valid message's follower count (from the
    payload's user object), the audience the author's messages went out to;
    ``max_followers`` is the largest count seen.  Partial aggregates, so an
    author writing a large share of the feed costs one buffer per task.
    """
    parsed = parse_payloads(feed, "post_id", "user_handle", followers="user.followers").where(is_valid())
    followers = F.try_variant_get("followers", "$", "string").try_cast("long")
    messages = parsed.select("post_id", "user_handle", "text", followers.alias("followers")).distinct()
    return messages.groupBy("user_handle").agg(
        F.count(F.lit(1)).alias("n_messages"), F.sum(F.size(hashtags("text"))).cast("long").alias("n_tags"),
        F.sum(F.col("followers").cast("decimal(38,0)")).alias("followers_reached"), F.max("followers").alias("max_followers"))


def author_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return author_reach(_feed(spark, data_dir))


AUTHOR_REACH_SQL = f"""
SELECT v.user_handle, count(*) AS n_messages, CAST(coalesce(sum(t.n), 0) AS BIGINT) AS n_tags,
       CAST(sum(f.followers) AS DECIMAL(38, 0)) AS followers_reached, max(f.followers) AS max_followers
FROM ({VALID_MESSAGES_SQL}) v
LEFT JOIN (SELECT post_id, count(*) AS n FROM ({HASHTAG_OCCURRENCES_SQL}) h GROUP BY post_id) t USING (post_id)
LEFT JOIN (SELECT DISTINCT post_id, TRY_CAST(json_extract(payload, '$.user.followers') AS BIGINT) AS followers
           FROM feed_posts WHERE json_valid(payload)) f USING (post_id)
GROUP BY v.user_handle
"""
