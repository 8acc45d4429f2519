"""Classification quality per class from a confusion table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tessera.functions.numbers import ratio


def _class_text(c) -> F.Column:
    return F.col(c).cast("double").cast("long").cast("string")


def classification_report(df: DataFrame, truth: str, prediction: str) -> DataFrame:
    """Precision, recall, F1 and support per class, and a support-weighted average row.

    The rows are first reduced to a confusion table (one row per truth and
    prediction pair), so everything after the first aggregate is tiny.  A
    ratio with a zero denominator is 0.
    """
    pairs = df.groupBy(_class_text(truth).alias("t"), _class_text(prediction).alias("p")).count()
    n = F.col("count")
    contributions = pairs.select(F.explode(F.array(
        F.struct(F.col("t").alias("class"), F.lit(0).cast("long").alias("predicted"), n.alias("actual"),
                 F.when(F.col("t") == F.col("p"), n).otherwise(F.lit(0).cast("long")).alias("tp")),
        F.struct(F.col("p").alias("class"), n.alias("predicted"), F.lit(0).cast("long").alias("actual"),
                 F.lit(0).cast("long").alias("tp")),
    )).alias("c")).select("c.*")
    per_class = contributions.where(F.col("class").isNotNull()).groupBy("class").agg(
        F.sum("tp").alias("tp"), F.sum("predicted").alias("predicted"), F.sum("actual").alias("support"))
    p = F.coalesce(ratio(F.col("tp"), F.col("predicted")), F.lit(0.0))
    r = F.coalesce(ratio(F.col("tp"), F.col("support")), F.lit(0.0))
    scored = per_class.select("class", p.alias("precision"), r.alias("recall"), "support")
    scored = scored.withColumn("f1", F.coalesce(
        ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)))
    w = F.col("support")
    weighted = scored.agg(
        F.lit("weighted avg").alias("class"),
        F.coalesce(ratio(F.sum(F.col("precision") * w), F.sum(w)), F.lit(0.0)).alias("precision"),
        F.coalesce(ratio(F.sum(F.col("recall") * w), F.sum(w)), F.lit(0.0)).alias("recall"),
        F.coalesce(ratio(F.sum(F.col("f1") * w), F.sum(w)), F.lit(0.0)).alias("f1"),
        F.coalesce(F.sum(w), F.lit(0)).cast("long").alias("support"))
    cols = ["class", "precision", "recall", "f1", "support"]
    return scored.select(*cols).unionByName(weighted.select(*cols))
