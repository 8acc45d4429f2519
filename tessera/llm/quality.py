"""Quality rules: a table of thresholds over length, symbol, stop-word and line measures.

The table is compiled into one projection of built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm.common import words
from tessera.sources.tables import read_table

SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 8

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = ("the", "be", "to", "of", "and", "that", "have", "with", "a", "in", "is", "it", "for", "as", "was", "on", "are",
              "der", "die", "das", "und", "in", "den", "von", "zu", "mit", "sich", "des", "auf", "für", "ist", "im", "dem",
              "le", "la", "les", "de", "des", "et", "un", "une", "du", "dans", "que", "est", "pour", "qui", "en",
              "el", "los", "las", "y", "por", "con", "para", "se", "del", "una", "al", "lo", "no", "es")


@dataclass(frozen=True)
class Rule:
    """``measure`` must lie in [low, high]; a text without the measure (such as a mean over no words) fails."""
    name: str
    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("length", "n_words", low=20),
    Rule("repetition", "repeat_ratio", high=0.30),
    Rule("word_length", "mean_word_chars", low=2.0, high=12.0),
    Rule("symbols", "symbol_ratio", high=0.05),
    Rule("stop_words", "stop_word_ratio", low=0.05),
    Rule("repeated_lines", "dup_line_ratio", high=0.40),
    Rule("stutter", "stutter_ratio", high=0.30),
)


def with_repeated_words(docs: DataFrame, found: str, size: int = WINDOW_WORDS) -> DataFrame:
    """Add ``n_repeat_words``: how many words of the array ``found`` lie in a run of ``size`` words that it holds twice or more.

    ``size`` must be a power of two: runs are told apart by 64-bit hashes, each
    made from the hashes of its two halves.  Only texts that repeat a run sort
    their (hash, position) pairs, which brings equal runs together; each
    repeated run then covers up to ``size`` new words.

    Every step is a column of its own that the next names more than once, so
    the optimizer works each out once for a row.
    """
    none = F.array().cast("array<bigint>")
    df, step = docs.withColumn("_runs", F.transform(found, lambda w: F.xxhash64(w))), 1
    while step < size:
        df = df.withColumn("_runs", F.zip_with("_runs", F.slice("_runs", F.lit(step + 1), F.greatest(F.lit(0), F.size("_runs") - step)),
                                               lambda a, b: F.xxhash64(a, b)))
        step *= 2
    df = df.withColumn("_runs", F.slice("_runs", F.lit(1), F.greatest(F.lit(0), F.size("_runs") - size + 1)))
    pairs = F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("_sorted", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), pairs))
    equal = lambda r, i: F.coalesce(F.get("_sorted", i)["h"] == r["h"], F.lit(False))
    twins = F.filter("_sorted", lambda r, i: equal(r, i - 1) | equal(r, i + 1))
    df = df.withColumn("_starts", F.coalesce(F.sort_array(F.transform(twins, lambda r: r["i"].cast("long"))), none))
    steps = F.transform("_starts", lambda p, i: F.least(F.lit(size), F.coalesce(F.get("_starts", i + 1) - p, F.lit(size))))
    covered = F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)
    return df.withColumn("n_repeat_words", covered).drop("_runs", "_sorted", "_starts")


def measured(docs: DataFrame, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """``doc_id`` with the counts and ratios that rules can name."""
    text = F.coalesce(docs["text"], F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    split = docs.select("doc_id", words(text).alias("w"), lines.alias("lines"),
                        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"))
    forms = sorted({form for w in stop_words for form in (w, w.capitalize(), w.upper())})
    counted = with_repeated_words(split, "w").select(
        "doc_id", F.size("w").cast("long").alias("n_words"), F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        "n_symbols", F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", F.size(F.filter("w", lambda w: w.isin(forms))).alias("n_stop_words"),
        F.size(F.filter("w", lambda w, i: w == F.get("w", i - 1))).alias("n_stutters"))
    per = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole))
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        per("word_chars", "n_words").alias("mean_word_chars"), per("n_symbols", "word_chars").alias("symbol_ratio"),
        per("n_stop_words", "n_words").alias("stop_word_ratio"), per("n_dup_lines", "n_lines").alias("dup_line_ratio"),
        per("n_repeat_words", "n_words").alias("repeat_ratio"), per("n_stutters", "n_words").alias("stutter_ratio"))


def failed_rules(rules: Sequence[Rule] = RULES) -> Column:
    """The names of the rules that a row of :func:`measured` breaks."""
    def broken(rule: Rule) -> Column:
        value = F.col(rule.measure)
        inside = F.lit(True)
        if rule.low is not None:
            inside = inside & (value >= rule.low)
        if rule.high is not None:
            inside = inside & (value <= rule.high)
        return F.when(~F.coalesce(inside, F.lit(False)), F.lit(rule.name))

    return F.array_compact(F.array(*[broken(r) for r in rules]))


def quality_report(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``kept`` and the rules it breaks.

    ``base_failed`` marks texts under 20 words, or with over 30% of their words
    in repeated eight-word runs.  A document is kept if it passes that and every
    rule.  A null text counts as empty and is not kept; repeated rows are judged
    alike; columns other than ``doc_id`` and ``text`` are not read.
    """
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (measured(docs).withColumn("failed_rules", failed_rules(rules))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    base_failed.alias("base_failed"), (~base_failed & (F.size("failed_rules") == 0)).alias("kept"),
                    "mean_word_chars", "symbol_ratio", "stop_word_ratio", "dup_line_ratio", "stutter_ratio", "failed_rules"))


def quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_report(read_table(spark, data_dir, "documents"))
