"""Tokens, hashtags and keywords of message text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, functions as F

from tessera.functions.numbers import as_col

# A word for keyword matching is a maximal run of Unicode letters and digits.
NON_WORD = r"[^\p{L}\p{Nd}]+"


def space_tokens(c: Column | str) -> Column:
    """Split on every single space; empty tokens are kept ('' -> [''])."""
    return F.split(as_col(c), " ", -1)


def is_hashtag(token: Column) -> Column:
    return token.startswith("#")


def hashtag(token: Column) -> Column:
    """A hashtag token lower-cased, punctuation kept ('#A,' -> '#a,')."""
    return F.lower(token)


def hashtags(c: Column | str) -> Column:
    """All hashtags of a text in order, repeats kept."""
    return F.transform(F.filter(space_tokens(c), is_hashtag), hashtag)


def words(c: Column | str) -> Column:
    """Lower-cased letter-and-digit words of a text."""
    return F.filter(F.split(F.lower(as_col(c)), NON_WORD, -1), lambda w: w != "")


def mentions_any(c: Column | str, keywords: Iterable[str]) -> Column:
    """True when one of the text's words equals a keyword, ignoring case."""
    wanted = F.array(*[F.lit(k.lower()) for k in keywords])
    return F.arrays_overlap(words(c), wanted)
