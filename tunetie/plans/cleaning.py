"""Cleaning and deduplication rules applied to songs and assets before matching.

The equal-title pipeline applies light cleaning and keeps rows without a writer for manual review.
The near-title pipeline removes more punctuation and drops those rows, since their matches could
not be confirmed.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tunetie.functions.text import (
    Rule,
    collapse_spaces,
    empty_to_null,
    placeholders_to_null,
    remove_bracketed_notes,
    remove_chars,
    remove_phrases,
    remove_question_marks,
    replace_value,
    strip_chars,
    strip_in_order,
    unchanged,
)
from tunetie.operators.dedupe import keep_smallest_id
from tunetie.operators.frames import with_columns_evaluated_once

# Placeholders that catalogs and exports use for an unknown writer.
UNKNOWN_WRITERS = ("UNKNOWN", "UNKNOWN WRITER", "UNKNOWN WRITER (999990)")
# Placeholders that are safe to remove from within a list of names.
UNKNOWN_WRITER_PHRASES = ("UNKNOWN WRITER", "UNKNOWN WRITER (999990)")

# Individual cleaning rules, keyed by the names used in reports.
SINGLE_RULES: dict[str, Rule] = {
    "uppercase": F.upper,
    "trim_spaces": F.trim,
    "strip_chars": strip_chars,
    "strip_in_order": strip_in_order,
    "remove_tabs_newlines": partial(remove_chars, chars="\t\n"),
    "remove_double_quotes": partial(remove_chars, chars='"'),
    "remove_apostrophes": partial(remove_chars, chars="'"),
    "remove_hyphens_pipes": partial(remove_chars, chars="-|"),
    "remove_question_marks": remove_question_marks,
    "collapse_spaces": collapse_spaces,
    "replace_lone_quote": partial(replace_value, old='"', new=""),
    "placeholders_to_null": partial(placeholders_to_null, placeholders=UNKNOWN_WRITERS),
    "empty_to_null": empty_to_null,
    "remove_phrases": partial(remove_phrases, phrases=UNKNOWN_WRITER_PHRASES),
    "remove_bracketed_notes": remove_bracketed_notes,
}


def exact_title(title: Column) -> Column:
    """Uppercase, remove double quotes, hyphens and pipes, and strip both ends."""
    return empty_to_null(strip_chars(remove_chars(F.upper(title), '"-|')))


def exact_composer(composer: Column) -> Column:
    """Uppercase, strip both ends, and convert blanks and placeholders to null."""
    return placeholders_to_null(strip_chars(F.upper(composer)), ("", *UNKNOWN_WRITERS))


def exact_writers(writers: Column) -> Column:
    """Remove question marks from garbled names, then apply `exact_composer`."""
    return exact_composer(remove_question_marks(writers))


def fuzzy_title(title: Column) -> Column:
    """Uppercase, remove tabs, newlines, quotes, hyphens and pipes, and collapse spaces."""
    return empty_to_null(collapse_spaces(remove_chars(F.upper(title), "\t\n\"'-|")))


def fuzzy_writers(writers: Column) -> Column:
    """Uppercase, remove tabs, newlines and placeholder phrases, and trim spaces."""
    names = F.upper(remove_chars(writers, "\t\n"))
    return empty_to_null(F.trim(remove_phrases(names, UNKNOWN_WRITER_PHRASES)))


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning rules for a dataset with id, `title` and writer columns."""

    id_column: str
    writer_column: str
    title_rule: Rule
    writer_rule: Rule
    needs_id: bool = False
    needs_writer: bool = False

    @property
    def key(self) -> list[str]:
        """The deduplication key columns."""
        return ["title", self.writer_column]

    @property
    def required(self) -> list[str]:
        """The columns that must not be null after cleaning, in the order they are checked."""
        required_by_column = {
            self.id_column: self.needs_id,
            "title": True,
            self.writer_column: self.needs_writer,
        }
        return [
            column for column, is_required in required_by_column.items() if is_required
        ]

    def apply(self, raw_df: DataFrame) -> DataFrame:
        """Clean the text columns and set empty ids to null, keeping all rows and other columns."""
        cleaned_cols = {
            "title": self.title_rule(F.col("title")),
            self.writer_column: self.writer_rule(F.col(self.writer_column)),
        }
        if isinstance(raw_df.schema[self.id_column].dataType, StringType):
            cleaned_cols[self.id_column] = empty_to_null(F.col(self.id_column))
        return with_columns_evaluated_once(raw_df, cleaned_cols)

    def fault(self) -> Column:
        """Return the rejection reason for a row from `apply`, such as no_title, or null if valid."""
        return F.coalesce(
            *(F.when(F.isnull(column), f"no_{column}") for column in self.required)
        )

    def usable(self, raw_df: DataFrame) -> DataFrame:
        """Return cleaned rows with no nulls in the required columns, including duplicates."""
        not_null_expr = " AND ".join(
            f"`{column}` IS NOT NULL" for column in self.required
        )
        return self.apply(raw_df.filter(not_null_expr)).filter(not_null_expr)

    def spellings(self, raw_df: DataFrame) -> DataFrame:
        """Return the distinct (id, title, writer) combinations among the valid cleaned rows."""
        return self.usable(raw_df).select(self.id_column, *self.key).distinct()

    def deduplicate(self, cleaned_df: DataFrame) -> DataFrame:
        """Deduplicate by title and writer, keeping the smallest id."""
        return keep_smallest_id(cleaned_df, self.key, self.id_column)

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Return the cleaned, valid and deduplicated rows used for matching."""
        return self.deduplicate(self.usable(raw_df))

    def preceded_by(
        self, title: Rule = unchanged, writer: Rule = unchanged
    ) -> CleaningRules:
        """Return a copy with preprocessing steps for the raw title and writer columns."""
        return replace(
            self,
            title_rule=lambda text: self.title_rule(title(text)),
            writer_rule=lambda text: self.writer_rule(writer(text)),
        )

    def followed_by(self, writer: Rule) -> CleaningRules:
        """Return a copy with a postprocessing step for the cleaned writer column."""
        return replace(self, writer_rule=lambda text: writer(self.writer_rule(text)))

    def with_id(self, id_column: str) -> CleaningRules:
        """Return a copy that uses a different id column."""
        return replace(self, id_column=id_column)


EXACT_CATALOG = CleaningRules("song_id", "composer", exact_title, exact_composer)
EXACT_ASSETS = CleaningRules(
    "asset_id", "writers", exact_title, exact_writers, needs_id=True
)
FUZZY_CATALOG = CleaningRules(
    "custom_id", "composer", fuzzy_title, fuzzy_writers, needs_writer=True
)
FUZZY_ASSETS = CleaningRules(
    "asset_id", "writers", fuzzy_title, fuzzy_writers, needs_id=True, needs_writer=True
)
