"""The tuning queries in DuckDB SQL."""

from __future__ import annotations

from tunetie.queries import terms_sql as terms
from tunetie.queries.cleaning_sql import (
    CLEAN_CATALOG_EXACT,
    SONG_CATALOG_BY_FUZZY_RULES,
    USABLE_EXACT_ASSETS,
    USABLE_FUZZY_ASSETS,
)
from tunetie.queries.equal_titles_sql import SCORED_CANDIDATES, WRITER_SCORE
from tunetie.queries.near_titles_sql import (
    NEAR_TITLE_MATCHES,
    WRITER_DISTANCE,
    near_title_pairs_sql,
)

SCORE_TOKEN_SET = f"SELECT review_id, {WRITER_SCORE} AS score FROM pair_reviews"

SCORE_EDIT_DISTANCE = f"""
    SELECT review_id, {terms.edit_distance("song_title", "asset_title")} AS title_distance,
           {WRITER_DISTANCE} AS distance
    FROM pair_reviews
"""

MATCH_SUMMARY = f"""
    SELECT count(*) AS candidates,
           count(*) FILTER (score >= 85) AS match_pairs,
           count(*) FILTER (composer IS NULL OR writers IS NULL) AS review_pairs,
           count(*) FILTER (score < 85) AS reject_pairs,
           count(DISTINCT song_id) FILTER (score >= 85) AS matched_songs,
           count(DISTINCT asset_id) FILTER (score >= 85) AS matched_assets
    FROM ({SCORED_CANDIDATES})
"""

SCORE_THRESHOLD_SWEEP = f"""
    WITH scored AS MATERIALIZED ({SCORED_CANDIDATES})
    SELECT minimum::INT AS minimum, count(*) FILTER (score = minimum) AS pairs_at,
           count(score) AS pairs_kept, count(DISTINCT song_id) AS songs_kept,
           count(DISTINCT asset_id) AS assets_kept
    FROM range(101) minimums(minimum) LEFT JOIN scored ON score >= minimum
    GROUP BY minimums.minimum
"""

WRITER_DISTANCE_SWEEP = f"""
    WITH cells AS MATERIALIZED (
        SELECT title_distance, distance, count(*) AS pairs_at
        FROM ({NEAR_TITLE_MATCHES}) GROUP BY ALL
    )
    SELECT c.*, sum(k.pairs_at)::BIGINT AS pairs_kept
    FROM cells c JOIN cells k ON k.title_distance <= c.title_distance AND k.distance <= c.distance
    GROUP BY ALL
"""

COMPARE_FLOWS = f"""
    WITH near_pairs AS MATERIALIZED (
        {near_title_pairs_sql(SONG_CATALOG_BY_FUZZY_RULES, USABLE_FUZZY_ASSETS)}
    ),
    exact AS (
        SELECT asset_id, count(DISTINCT song_id) AS songs
        FROM ({CLEAN_CATALOG_EXACT}) JOIN ({USABLE_EXACT_ASSETS}) USING (title)
        WHERE {WRITER_SCORE} >= 85 GROUP BY asset_id
    ),
    fuzzy AS (
        SELECT asset_id, count(DISTINCT song_id) AS songs
        FROM near_pairs WHERE {WRITER_DISTANCE} <= 15 GROUP BY asset_id
    )
    SELECT asset_id, coalesce(exact.songs, 0) AS exact_songs,
           coalesce(fuzzy.songs, 0) AS fuzzy_songs,
           CASE WHEN fuzzy.songs IS NULL THEN 'exact' WHEN exact.songs IS NULL THEN 'fuzzy'
                ELSE 'both' END AS found_by
    FROM exact FULL JOIN fuzzy USING (asset_id)
"""
