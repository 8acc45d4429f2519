"""Things that go together: movies rated alike, and hashtags used in the same messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions.text import hashtags
from tessera.operators.ordering import top_rows_per_group
from tessera.plans.feed import HASHTAG_OCCURRENCES_SQL
from tessera.plans.learning import latest_ratings
from tessera.session import shared_root
from tessera.sources.feed import valid_messages
from tessera.sources.tables import read_table


def both_ways(pairs: DataFrame, item: str, other: str) -> DataFrame:
    """Every pair ``a, b`` as two rows, one from either side, without working the pairs out twice."""
    sides = F.array(F.struct(F.col("a").alias(item), F.col("b").alias(other)), F.struct(F.col("b").alias(item), F.col("a").alias(other)))
    return pairs.withColumn("side", F.explode(sides)).select("side.*", *[c for c in pairs.columns if c not in ("a", "b")])


def similar_movies(ratings: DataFrame, n: int = 10) -> DataFrame:
    """For every movie the ``n`` movies with the most similar ratings, for 'more like this' lists.

    The similarity is the cosine of two movies' ratings over all users, where no
    rating counts as 0.  Only finite ratings above 0 count, and only a user's
    last one of a movie.  A user's ratings meet in a join whose products are
    added up before the next shuffle; a user has at most one rating per movie,
    so even the busiest one adds no more pairs than the movies have.
    """
    shared_root(ratings.sparkSession)
    usable = ratings.where((F.col("rating") > 0) & (F.col("rating") < float("inf")))
    latest = latest_ratings(usable).select("user_id", "movie_id", "rating").checkpoint()
    squares = latest.groupBy("movie_id").agg(F.sum(F.col("rating") * F.col("rating")).alias("square"))
    one = latest.select("user_id", F.col("movie_id").alias("a"), F.col("rating").alias("rating_a"))
    two = latest.select("user_id", F.col("movie_id").alias("b"), F.col("rating").alias("rating_b"))
    products = (one.join(two, "user_id").where("a < b").groupBy("a", "b")
                .agg(F.sum(F.col("rating_a") * F.col("rating_b")).alias("product")))
    measured = (products.join(squares.select(F.col("movie_id").alias("a"), F.col("square").alias("square_a")), "a")
                .join(squares.select(F.col("movie_id").alias("b"), F.col("square").alias("square_b")), "b")
                .select("a", "b", F.round(F.col("product") / F.sqrt(F.col("square_a") * F.col("square_b")), 9).alias("similarity")))
    order = [F.desc("similarity"), F.asc("similar_movie_id")]
    return (top_rows_per_group(both_ways(measured, "movie_id", "similar_movie_id"), ["movie_id"], order, n)
            .select("movie_id", "rank", "similar_movie_id", "similarity"))


def similar_movies_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return similar_movies(read_table(spark, data_dir, "movie_ratings"), n)


SIMILAR_MOVIES_SQL = """
WITH latest AS (
  SELECT user_id, movie_id, arg_max(rating, struct_pack(t := rated_at, r := rating)) AS rating
  FROM movie_ratings WHERE isfinite(rating) AND rating > 0 GROUP BY user_id, movie_id),
squares AS (SELECT movie_id, sum(rating * rating) AS square FROM latest GROUP BY movie_id),
products AS (
  SELECT a.movie_id, b.movie_id AS similar_movie_id, sum(a.rating * b.rating) AS product
  FROM latest a JOIN latest b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2),
measured AS (
  SELECT p.movie_id, similar_movie_id, round(product / sqrt(x.square * y.square), 9) AS similarity
  FROM products p JOIN squares x ON x.movie_id = p.movie_id JOIN squares y ON y.movie_id = similar_movie_id)
SELECT movie_id, rank, similar_movie_id, similarity FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id) AS INTEGER) AS rank FROM measured) r
WHERE rank <= 10
"""


def related_hashtags(messages: DataFrame, n: int = 10) -> DataFrame:
    """For every hashtag the ``n`` hashtags most often used in the same messages, to show what it is about.

    A message's tags are sorted and each is paired with those after it only, so
    a pair is counted once, by partial sums, and then listed from both sides.
    """
    tags = messages.select(F.array_sort(F.array_distinct(hashtags("text"))).alias("tags")).where(F.size("tags") > 1)
    pairs = (tags.select("tags", F.posexplode("tags").alias("place", "a"))
             .select("a", F.explode(F.slice("tags", F.col("place") + 2, F.size("tags"))).alias("b")))
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_together"))
    order = [F.desc("n_together"), F.asc("related_tag")]
    return (top_rows_per_group(both_ways(counts, "tag", "related_tag"), ["tag"], order, n)
            .select("tag", "rank", "related_tag", "n_together"))


def related_hashtags_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return related_hashtags(valid_messages(read_table(spark, data_dir, "feed_posts")), n)


RELATED_HASHTAGS_SQL = f"""
WITH tags AS (SELECT DISTINCT post_id, tag FROM ({HASHTAG_OCCURRENCES_SQL}) h)
SELECT tag, rank, related_tag, n_together FROM (
  SELECT a.tag, b.tag AS related_tag, count(*) AS n_together,
         CAST(row_number() OVER (PARTITION BY a.tag ORDER BY count(*) DESC, b.tag) AS INTEGER) AS rank
  FROM tags a JOIN tags b ON a.post_id = b.post_id AND a.tag <> b.tag GROUP BY a.tag, b.tag) r
WHERE rank <= 10
"""
