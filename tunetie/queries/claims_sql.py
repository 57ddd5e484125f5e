"""DuckDB SQL reference implementations of the claims queries."""

from __future__ import annotations

from tunetie.queries import terms_sql as terms
from tunetie.queries.cleaning_sql import (
    CLEAN_ASSETS_EXACT,
    CLEAN_CATALOG_EXACT,
    EXACT_SONG_ROWS,
    USABLE_EXACT_ASSETS,
)
from tunetie.queries.equal_titles_sql import CONFIDENT_MATCHES, SCORED_CANDIDATES

BEST_SCORES = f"""
    SELECT song_id, asset_id, max(score) AS score
    FROM ({SCORED_CANDIDATES}) WHERE composer || writers IS NOT NULL GROUP BY ALL
"""

BEST_SONG_PER_ASSET = f"""
    SELECT asset_id, song_id, score, lead(score) OVER ranking AS runner_up_score
    FROM ({BEST_SCORES})
    WINDOW ranking AS (PARTITION BY asset_id ORDER BY score DESC, song_id)
    QUALIFY row_number() OVER ranking = 1 AND score >= 85
"""

TOP_ASSETS_PER_SONG = f"""
    SELECT song_id,
           (row_number() OVER (PARTITION BY song_id ORDER BY score DESC, asset_id))::INT AS place,
           asset_id, score
    FROM ({BEST_SCORES}) QUALIFY place <= 3
"""

ALL_MATCHED_ASSET_IDS = f"""
    WITH scored AS MATERIALIZED ({SCORED_CANDIDATES}),
    matches AS (SELECT * FROM scored WHERE score >= 85),
    links AS (
        SELECT song_id, e.asset_id, max(score) AS score
        FROM matches JOIN ({USABLE_EXACT_ASSETS}) e USING (title, writers) GROUP BY ALL
    )
    SELECT *, NOT EXISTS (
        FROM matches m WHERE m.song_id = links.song_id AND m.asset_id = links.asset_id
    ) AS recovered
    FROM links
"""

SONG_MATCH_STATUS = f"""
    SELECT s.song_id,
           CASE WHEN max(score) >= 85 THEN 'matched'
                WHEN count(p.title) > count(score) THEN 'review'
                WHEN count(p.title) > 0 THEN 'rejected'
                WHEN count(s.title) > 0 THEN 'no_candidate'
                ELSE 'no_title' END AS status,
           count(p.title) AS pairs, max(score) AS best_score
    FROM (SELECT DISTINCT song_id, title, composer FROM ({EXACT_SONG_ROWS})) s
    LEFT JOIN ({SCORED_CANDIDATES}) p
      ON p.title = s.title AND p.composer IS NOT DISTINCT FROM s.composer
    GROUP BY s.song_id
"""

UNMATCHED_ASSETS = f"""
    SELECT e.*,
           CASE WHEN count(p.title) = 0 THEN 'no_candidate'
                WHEN count(p.title) > count(score) THEN 'review' ELSE 'rejected' END AS reason,
           max(score) AS best_score
    FROM ({CLEAN_ASSETS_EXACT}) e
    LEFT JOIN ({SCORED_CANDIDATES}) p
      ON p.title = e.title AND p.writers IS NOT DISTINCT FROM e.writers
    GROUP BY ALL HAVING coalesce(max(score), 0) < 85
"""

CONTESTED_ASSETS = f"""
    SELECT asset_id, count(DISTINCT song_id) AS songs,
           array_to_string(list_sort(list(DISTINCT song_id)), ',') AS song_ids,
           count(DISTINCT composer) AS composers
    FROM ({CONFIDENT_MATCHES}) GROUP BY asset_id HAVING songs > 1
"""

WRITER_CREDIT_COVERAGE = f"""
    WITH credited AS (
        SELECT writer_name, count(DISTINCT song_id) AS songs
        FROM (
            SELECT song_id, unnest({terms.credited_names("composer")}) AS writer_name
            FROM ({CLEAN_CATALOG_EXACT})
        )
        GROUP BY writer_name
    ),
    found AS (
        SELECT song_id, asset_id, unnest({terms.credited_names("composer")}) AS writer_name
        FROM ({CONFIDENT_MATCHES})
    )
    SELECT writer_name, songs, count(DISTINCT song_id) AS matched_songs,
           count(DISTINCT asset_id) AS matched_assets
    FROM credited LEFT JOIN found USING (writer_name) GROUP BY ALL
"""

SUGGEST_MISSING_WRITERS = f"""
    WITH sole AS (
        SELECT * FROM ({CLEAN_CATALOG_EXACT}) WHERE composer IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY title) = 1
    )
    SELECT e.asset_id, title, sole.song_id, composer AS suggested_writers,
           count(*) FILTER (score >= 85) AS agreeing, count(*) FILTER (score < 85) AS disagreeing
    FROM ({CLEAN_ASSETS_EXACT}) e JOIN sole USING (title)
    JOIN ({SCORED_CANDIDATES}) p USING (title, composer)
    WHERE e.writers IS NULL
    GROUP BY ALL
"""
