"""The expected final state of the stored tables, fully recomputed in DuckDB SQL."""

from __future__ import annotations

from tunetie.queries import terms_sql as terms
from tunetie.queries.cleaning_sql import CLEAN_CATALOG_EXACT, USABLE_SONGS
from tunetie.queries.equal_titles_sql import (
    CONFIDENT_MATCHES,
    SCORED_CANDIDATES,
    WRITER_SCORE,
)

INITIAL_ASSETS = """
    SELECT asset_id, title, writers FROM asset_export WHERE asset_id <> ''
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY row_no DESC) = 1
"""

LATEST_CHANGES = """
    SELECT * FROM asset_changes WHERE asset_id <> '' AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY changed_at DESC, change_id DESC) = 1
"""

MERGE_ASSET_CHANGES = f"""
    WITH winners AS ({LATEST_CHANGES})
    SELECT asset_id, title, writers, change_id FROM winners WHERE change_type = 'upsert'
    UNION ALL
    SELECT *, NULL FROM ({INITIAL_ASSETS}) ANTI JOIN winners USING (asset_id)
"""


def asset_matches_sql(raw_assets: str) -> str:
    """Build SQL that cleans raw assets and finds the best score per matching asset and song id."""
    return f"""
        SELECT asset_id, song_id, max({WRITER_SCORE}) AS score
        FROM ({CLEAN_CATALOG_EXACT})
        JOIN (
            SELECT asset_id, {terms.exact_title("title")} AS title,
                   {terms.exact_writers("writers")} AS writers
            FROM ({raw_assets})
        ) USING (title)
        GROUP BY asset_id, song_id HAVING score >= 85
    """


UPSERT_MATCHES_FROM_CHANGES = asset_matches_sql(MERGE_ASSET_CHANGES)

MATCH_CHANGES_BETWEEN_RUNS = f"""
    SELECT asset_id, song_id,
           CASE WHEN earlier.score IS NULL THEN 'added' WHEN later.score IS NULL THEN 'removed'
                ELSE 'rescored' END AS difference,
           earlier.score AS old_score, later.score AS new_score
    FROM ({asset_matches_sql(INITIAL_ASSETS)}) earlier
    FULL JOIN ({UPSERT_MATCHES_FROM_CHANGES}) later USING (asset_id, song_id)
    WHERE earlier.score IS DISTINCT FROM later.score
"""

MERGE_NEW_SONGS = f"""
    SELECT *, NOT EXISTS (
        FROM ({USABLE_SONGS}) s
        WHERE s.title = m.title AND s.composer = m.composer
          AND coalesce(registered_at < TIMESTAMPTZ '2024-12-01 00:00:00+00', true)
    ) AS is_new
    FROM ({CONFIDENT_MATCHES}) m
"""

MERGE_REVIEW_VERDICTS = f"""
    WITH verdicts AS (
        SELECT * FROM pair_reviews WHERE is_match IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY song_id, asset_id ORDER BY reviewed_at DESC, review_id DESC
        ) = 1
    ),
    scored AS MATERIALIZED ({SCORED_CANDIDATES}),
    proposed AS (
        SELECT song_id, asset_id, max(score) AS score
        FROM scored WHERE score IS NULL OR score >= 85 GROUP BY ALL
    )
    SELECT song_id, asset_id,
           CASE WHEN is_match THEN 'confirmed' WHEN NOT is_match THEN 'refused'
                WHEN score IS NOT NULL THEN 'matched' ELSE 'open' END AS status,
           review_id
    FROM proposed FULL JOIN verdicts USING (song_id, asset_id)
"""
