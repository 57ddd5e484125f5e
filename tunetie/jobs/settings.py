"""Input configuration for the file-based jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from tunetie.functions.text import Rule, placeholders_to_null, remove_accents
from tunetie.plans.cleaning import SINGLE_RULES, CleaningRules
from tunetie.sources.delimited import read_with_layout
from tunetie.sources.layouts import Layout
from tunetie.sources.stages import run_concurrently

NAMED_RULES: dict[str, Rule] = {**SINGLE_RULES, "remove_accents": remove_accents}


class SettingError(ValueError):
    """Raised when a setting specifies an unknown rule or an invalid layout."""


@dataclass(frozen=True)
class InputFile:
    """A job's input path, with its default layout, cleaning rules and column types."""

    path: str
    layout: Layout
    rules: CleaningRules
    types: Mapping[str, DataType] | None = None


@dataclass(frozen=True)
class InputSettings:
    """Optional overrides for how both input files are read and cleaned.

    A layout overrides the job's default layout. Fields equal to one of the `null_tokens` are read
    as null. `title_rules` and `writer_rules` are functions or names from `NAMED_RULES`, applied to
    the raw values before the default cleaning. Cleaned writer values in `placeholders` are treated
    as null. Disabling `multiline` makes files splittable in Spark, but requires that no value
    contains a line break.
    """

    catalog_layout: Layout | None = None
    asset_layout: Layout | None = None
    null_tokens: Sequence[str] = ()
    title_rules: Sequence[str | Rule] = ()
    writer_rules: Sequence[str | Rule] = ()
    placeholders: Sequence[str] = ()
    multiline: bool = True

    def __post_init__(self) -> None:
        names = {
            rule
            for rule in (*self.title_rules, *self.writer_rules)
            if not callable(rule)
        }
        if unknown := sorted(names - NAMED_RULES.keys()):
            raise SettingError(
                f"unknown rules {unknown}; choose from {sorted(NAMED_RULES)}"
            )

    def read_lists(
        self, spark: SparkSession, catalog: InputFile, assets: InputFile
    ) -> list[DataFrame]:
        """Read both inputs concurrently and return the cleaned songs and assets."""
        return run_concurrently(
            spark,
            partial(self._read, spark, catalog, self.catalog_layout or catalog.layout),
            partial(self._read, spark, assets, self.asset_layout or assets.layout),
        )

    def _read(self, spark: SparkSession, file: InputFile, layout: Layout) -> DataFrame:
        provided = [*layout.leading_columns, *layout.columns.values()]
        required = [file.rules.id_column, *file.rules.key]
        if any(provided.count(column) != 1 for column in required):
            raise SettingError(
                f"the layout of {file.path} must give {required}, but gives {provided}"
            )
        raw = read_with_layout(
            spark, file.path, layout, file.types, self.multiline, self.null_tokens
        )
        placeholders = [placeholder.upper() for placeholder in self.placeholders]
        return (
            file.rules.preceded_by(
                _compose_rules(self.title_rules), _compose_rules(self.writer_rules)
            )
            .followed_by(
                writer=partial(placeholders_to_null, placeholders=placeholders)
            )
            .clean(raw)
        )


def _compose_rules(rules: Sequence[str | Rule]) -> Rule:
    return lambda raw: reduce(
        lambda text, rule: NAMED_RULES.get(rule, rule)(text), rules, raw
    )
