"""Tokenization functions for text columns. All of them preserve nulls."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunetie.functions.text import strip_chars

# Commas are excluded because they can appear within a single name, as in "Abbott, Ada".
NAME_SEPARATORS = "/;|&"


def tokens_in_order(text: Column) -> Column:
    """Extract lowercase tokens of ASCII letters, digits and underscores in their original order.

    Non-ASCII characters are removed first so that they do not split a word.
    """
    normalized = F.lower(F.regexp_replace(text, r"[^\x00-\x7F]+", ""))
    return F.regexp_extract_all(normalized, F.lit(r"\w+"), 0)


def tokens(text: Column) -> Column:
    """Return the distinct tokens in sorted order."""
    return F.sort_array(F.array_distinct(tokens_in_order(text)))


def token_key(text: Column) -> Column:
    """Join the tokens with spaces to build a key that ignores word order and punctuation."""
    return F.array_join(tokens(text), " ")


def words(text: Column) -> Column:
    """Return the distinct space-separated words, without normalization."""
    return F.array_distinct(F.array_remove(F.split(text, " "), ""))


def shingles(text: Column, width: int = 3) -> Column:
    """Return the distinct n-grams of `width` code points. A shorter string yields only itself."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - (width - 1), F.lit(1)))
    return F.array_distinct(
        F.transform(starts, lambda start: F.substring(text, start, width))
    )


def credited_names(text: Column, placeholders: Iterable[str] = ()) -> Column:
    """Split a list of writers into distinct names, excluding blanks and `placeholders`."""
    names = F.transform(
        F.split(text, f"[{NAME_SEPARATORS}]"), lambda name: strip_chars(name)
    )
    return F.array_except(names, F.lit(["", *placeholders]))
