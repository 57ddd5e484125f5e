"""Asset and decision state derived from change or review feeds, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetie.operators.dedupe import keep_last
from tunetie.operators.joins import skew_join
from tunetie.plans import equal_title
from tunetie.plans.cleaning import EXACT_ASSETS
from tunetie.plans.equal_title import MINIMUM_SCORE

# Schema of an asset version. Exported rows have a null `changed_at`, so any change supersedes them.
VERSION_SCHEMA = (
    "asset_id string, title string, writers string,"
    " deleted boolean, changed_at timestamp, change_id bigint"
)


def invalid_change_reason() -> Column:
    """Return the rejection reason for a change, or null if the change is valid."""
    return F.expr("""CASE WHEN nvl(asset_id, '') = '' THEN 'no_asset_id'
                WHEN nvl(change_type, '') NOT IN ('upsert', 'delete') THEN 'unknown_change_type'
           END""")


def get_initial_versions(export: DataFrame) -> DataFrame:
    """Return each asset's initial version, taken from its last row in the export."""
    assets = export.filter("asset_id <> ''").select(
        "asset_id", "title", "writers", "row_no"
    )
    return keep_last(assets, ["asset_id"], ["row_no"]).selectExpr(
        "* EXCEPT (row_no)",
        "false AS deleted",
        "timestamp(NULL) AS changed_at",
        "bigint(NULL) AS change_id",
    )


def get_change_versions(changes: DataFrame) -> DataFrame:
    """Convert each valid change to an asset version."""
    return changes.filter(invalid_change_reason().isNull()).selectExpr(
        "asset_id",
        "title",
        "writers",
        "change_type = 'delete' AS deleted",
        "changed_at",
        "change_id",
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return each asset's latest version, keeping tombstones so stale late updates are ignored."""
    return keep_last(versions, ["asset_id"], ["changed_at", "change_id"])


def match_versions(
    songs: DataFrame, versions: DataFrame, min_score: int = MINIMUM_SCORE
) -> DataFrame:
    """Return confident matches for non-deleted versions, preserving the version columns."""
    return equal_title.matches(
        songs, EXACT_ASSETS.usable(versions.filter("NOT deleted")), min_score
    )


def diff_matches(
    songs: DataFrame,
    export: DataFrame,
    changes: DataFrame,
    min_score: int = MINIMUM_SCORE,
) -> DataFrame:
    """Return the matches added, removed or rescored by `changes`.

    Only changed assets can differ, so only their initial and latest versions are matched.
    """
    after = latest_versions(get_change_versions(changes))
    changed_ids = get_change_versions(changes).select("asset_id").distinct()
    before = get_initial_versions(skew_join(export, changed_ids, ["asset_id"], "semi"))
    return (
        match_versions(songs, before.unionByName(after), min_score)
        .groupBy("asset_id", "song_id")
        .agg(
            F.expr("max(if(change_id IS NULL, score, NULL)) AS old_score"),
            F.expr("max(if(change_id IS NULL, NULL, score)) AS new_score"),
        )
        .filter("old_score IS DISTINCT FROM new_score")
        .selectExpr(
            "asset_id",
            "song_id",
            """CASE WHEN old_score IS NULL THEN 'added'
                    WHEN new_score IS NULL THEN 'removed'
                    ELSE 'rescored' END AS difference""",
            "old_score",
            "new_score",
        )
    )
