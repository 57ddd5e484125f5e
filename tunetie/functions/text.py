"""Cleaning rules for text columns. Each maps a column to a column and preserves nulls."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from os.path import commonprefix

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

Rule = Callable[[Column], Column]

EDGE_WHITESPACE = " \t\n"

_BRACKETED_NOTE = r" *+(?:\([^()\[\]]*+\)|\[[^()\[\]]*+\])"


def unchanged(text: Column) -> Column:
    """Return the column unchanged (the identity rule)."""
    return text


def strip_chars(text: Column, chars: str = EDGE_WHITESPACE) -> Column:
    """Strip any combination of `chars` from both ends."""
    return F.btrim(text, F.lit(chars))


def strip_in_order(text: Column, chars: str = EDGE_WHITESPACE) -> Column:
    """Strip each of `chars` in order, without re-stripping characters exposed by a later step."""
    for char in chars:
        text = strip_chars(text, char)
    return text


def remove_chars(text: Column, chars: str) -> Column:
    """Remove all occurrences of each character in `chars`."""
    # `replace` works on the encoded bytes, so it is faster than `translate` for a few characters.
    for char in chars:
        text = F.replace(text, F.lit(char))
    return text


def remove_question_marks(text: Column) -> Column:
    """Remove question marks, which replace characters lost to encoding errors."""
    return remove_chars(text, "?")


def collapse_spaces(text: Column) -> Column:
    """Collapse consecutive spaces into one and trim leading and trailing spaces."""
    return F.trim(_replace_if_contains(text, "  ", " {2,}", " "))


def replace_value(text: Column, old: str, new: str) -> Column:
    """Replace values that exactly equal `old` with `new`. Substrings are not replaced."""
    return F.when(text == old, new).otherwise(text)


def placeholders_to_null(text: Column, placeholders: Iterable[str]) -> Column:
    """Convert values that exactly equal one of `placeholders` to null."""
    placeholders = list(placeholders)
    return F.when(~text.isin(placeholders), text) if placeholders else text


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def remove_phrases(text: Column, phrases: Iterable[str]) -> Column:
    """Remove `phrases` in a single pass, longest first, respecting word boundaries."""
    phrases = sorted(phrases, key=len, reverse=True)
    pattern = "|".join(_whole_word_pattern(phrase) for phrase in phrases)
    return _replace_if_contains(text, commonprefix(phrases), pattern, "")


def _replace_if_contains(
    text: Column, substr: str, pattern: str, replacement: str
) -> Column:
    """Run the regex only on values containing `substr`, which every match must also contain."""
    return F.when(
        text.contains(substr), F.regexp_replace(text, pattern, replacement)
    ).otherwise(text)


def _whole_word_pattern(phrase: str) -> str:
    lookbehind = r"(?<!\w)" if re.match(r"\w", phrase[:1], re.ASCII) else ""
    lookahead = r"(?!\w)" if re.match(r"\w", phrase[-1:], re.ASCII) else ""
    return lookbehind + re.escape(phrase) + lookahead


def remove_bracketed_notes(text: Column) -> Column:
    """Remove innermost bracketed notes such as `(Live)` or `[Remix]` and any preceding spaces."""
    return F.regexp_replace(text, _BRACKETED_NOTE, "")


def remove_accents(text: Column) -> Column:
    """Apply Unicode NFD normalization and remove nonspacing marks, in any script."""

    # Spark has no Unicode normalization function; Arrow's vectorized kernel avoids per-row Python.
    @F.arrow_udf(StringType())
    def decompose(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, form="NFD")

    return F.regexp_replace(decompose(text), r"\p{Mn}", "")
