"""Match multiple catalogs against one asset export, which is cleaned and joined only once."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetie.operators.frames import union_with_label, union_all
from tunetie.plans import equal_title
from tunetie.plans.equal_title import MINIMUM_SCORE
from tunetie.sources.stages import run_concurrently, save_stage, stage


@dataclass(frozen=True)
class MultiCatalogJob:
    """Writes each catalog's matches to `output/<name>` without modifying other catalogs' output."""

    spark: SparkSession
    output: str
    minimum: int = MINIMUM_SCORE

    def run(self, catalogs: Mapping[str, DataFrame], assets: DataFrame) -> DataFrame:
        """Match the named, cleaned catalogs and return the written rows.

        The first column of each catalog must be its id column.
        """
        invalid = [name for name in catalogs if not re.fullmatch(r"[^\W_][\w-]*", name)]
        if invalid or not catalogs:
            raise ValueError(
                f"expected one or more catalogs with plain folder names, got {invalid}"
            )
        songs = union_with_label(
            "catalog_name", {name: _with_string_id(catalogs[name]) for name in catalogs}
        )
        matches = stage(
            equal_title.matches(songs, assets, self.minimum).select(
                "catalog_name",
                "catalog_id",
                "asset_id",
                "title",
                "composer",
                "writers",
                "score",
            )
        )

        # A dynamic partition overwrite would leave stale rows for a catalog with no matches now.
        def write(name: str) -> DataFrame:
            return save_stage(
                matches.filter(F.col("catalog_name") == name), f"{self.output}/{name}"
            )

        return union_all(
            run_concurrently(self.spark, *(partial(write, name) for name in catalogs))
        )


def _with_string_id(songs: DataFrame) -> DataFrame:
    return songs.select(
        songs[0].cast("string").alias("catalog_id"), "title", "composer"
    )
