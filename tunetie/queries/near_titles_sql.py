"""The near-title queries in DuckDB SQL."""

from __future__ import annotations

from tunetie.queries import terms_sql as terms
from tunetie.queries.cleaning_sql import (
    CLEAN_ASSETS_EXACT,
    CLEAN_ASSETS_FUZZY,
    CLEAN_CATALOG_EXACT,
    CLEAN_CATALOG_FUZZY,
    SONG_CATALOG_BY_FUZZY_RULES,
)
from tunetie.queries.equal_titles_sql import REVIEW_QUEUE, WRITER_SCORE

WRITER_DISTANCE = terms.edit_distance("composer", "writers")


def near_title_pairs_sql(songs: str, assets: str) -> str:
    """Build SQL that joins `songs` to `assets` on a title edit distance of at most 2."""
    return f"""
        WITH near_songs AS MATERIALIZED ({songs}), near_assets AS MATERIALIZED ({assets}),
        near AS MATERIALIZED (
            {terms.near_texts("SELECT title FROM near_songs", "SELECT title FROM near_assets", 2)}
        )
        SELECT s.*, e.* RENAME (title AS asset_title), near.distance AS title_distance
        FROM near JOIN near_songs s ON s.title = near.a JOIN near_assets e ON e.title = near.b
    """


def _confident_matches_sql(pairs: str) -> str:
    return f"""
        WITH pairs AS MATERIALIZED ({pairs})
        SELECT * FROM (SELECT *, {WRITER_SCORE} AS score FROM pairs) WHERE score >= 85
    """


def _best_links_sql(songs: str, other_songs: str, other_id_column: str) -> str:
    return f"""
        SELECT song_id, {other_id_column}, title_distance, score
        FROM ({_confident_matches_sql(near_title_pairs_sql(songs, other_songs))})
        QUALIFY row_number() OVER (
            PARTITION BY song_id, {other_id_column} ORDER BY title_distance, score DESC
        ) = 1
    """


NEAR_CANDIDATES = f"""
    SELECT custom_id, asset_id, title, asset_title, composer, writers, title_distance
    FROM ({near_title_pairs_sql(CLEAN_CATALOG_FUZZY, CLEAN_ASSETS_FUZZY)})
"""

NEAR_TITLE_MATCHES = f"""
    WITH pairs AS MATERIALIZED ({NEAR_CANDIDATES})
    SELECT *, {WRITER_DISTANCE} AS distance FROM pairs
"""

NEAR_MATCHES_WITHIN_WRITER_DISTANCE = f"""
    SELECT * EXCLUDE (title_distance, distance) FROM ({NEAR_TITLE_MATCHES}) WHERE distance <= 15
"""

NEAR_TITLE_CONFIDENT_MATCHES = _confident_matches_sql(NEAR_CANDIDATES)

TIERED_ASSET_MATCHES = f"""
    WITH best AS (
        SELECT * FROM ({_confident_matches_sql(near_title_pairs_sql(CLEAN_CATALOG_EXACT, CLEAN_ASSETS_EXACT))})
        QUALIFY row_number() OVER (
            PARTITION BY asset_title, writers ORDER BY title_distance, score DESC, song_id
        ) = 1
    ),
    queued AS (SELECT DISTINCT title, writers FROM ({REVIEW_QUEUE}))
    SELECT e.*,
           CASE WHEN title_distance = 0 THEN 'equal' WHEN title_distance > 0 THEN 'near'
                WHEN queued.title IS NOT NULL THEN 'review' ELSE 'none' END AS tier,
           song_id, title_distance, score
    FROM ({CLEAN_ASSETS_EXACT}) e
    LEFT JOIN best ON best.asset_title = e.title AND best.writers = e.writers
    LEFT JOIN queued ON queued.title = e.title AND queued.writers IS NOT DISTINCT FROM e.writers
"""

_CUSTOM_SONGS_WITH_ID = f"""
    SELECT custom_id, title, composer AS writers
    FROM ({CLEAN_CATALOG_FUZZY}) WHERE custom_id IS NOT NULL
"""
LINK_TWO_CATALOGS = _best_links_sql(
    SONG_CATALOG_BY_FUZZY_RULES, _CUSTOM_SONGS_WITH_ID, "custom_id"
)

_OTHER_SONGS = f"""
    SELECT song_id AS other_song_id, title, composer AS writers FROM ({CLEAN_CATALOG_EXACT})
"""
CATALOG_NEAR_DUPLICATES = f"""
    SELECT * FROM ({_best_links_sql(CLEAN_CATALOG_EXACT, _OTHER_SONGS, "other_song_id")})
    WHERE song_id < other_song_id
"""

RELATIVE_DISTANCE_TITLE_JOIN = f"""
    WITH pairs AS MATERIALIZED (
        SELECT s.title, e.title AS asset_title, greatest(length(s.title), length(e.title)) AS longer
        FROM (SELECT DISTINCT title FROM ({CLEAN_CATALOG_FUZZY})) s
        JOIN (SELECT DISTINCT title FROM ({CLEAN_ASSETS_FUZZY})) e
          ON 20 * length(s.title) >= 17 * length(e.title)
         AND 20 * length(e.title) >= 17 * length(s.title)
    )
    SELECT title, asset_title, title_distance, 1 - title_distance / longer AS similarity
    FROM (SELECT *, {terms.edit_distance("title", "asset_title")} AS title_distance FROM pairs)
    WHERE 20 * title_distance <= 3 * longer
"""


def _title_overlaps_sql(tokens_expr: str) -> str:
    """Build SQL for the token intersection and union sizes of all overlapping title pairs."""
    song_tokens, asset_tokens = (
        f"""SELECT title, len(members) AS size, unnest(members) AS member
            FROM (SELECT title, list_distinct({tokens_expr}) AS members
                  FROM (SELECT DISTINCT title FROM ({source_sql})))"""
        for source_sql in (CLEAN_CATALOG_FUZZY, CLEAN_ASSETS_FUZZY)
    )
    return f"""
        SELECT s.title, e.title AS asset_title, count(*)::INT AS shared,
               (s.size + e.size - count(*))::INT AS total
        FROM ({song_tokens}) s JOIN ({asset_tokens}) e USING (member)
        GROUP BY s.title, e.title, s.size, e.size
    """


TITLE_WORD_OVERLAP_JOIN = f"""
    SELECT title, asset_title, shared AS shared_words, total AS all_words
    FROM ({_title_overlaps_sql("string_split(title, ' ')")}) WHERE 4 * shared >= 3 * total
"""

_TRIGRAMS = "list_transform(range(1, greatest(length(title) - 1, 2)), lambda p: substr(title, p, 3))"
# The result the approximate similarity join would return with perfect recall.
ALL_SIMILAR_TITLES = f"""
    SELECT title, asset_title, shared / total AS similarity
    FROM ({_title_overlaps_sql(_TRIGRAMS)}) WHERE 10 * shared >= 7 * total
"""

SAME_WRITER_TITLE_MATCHES = f"""
    WITH pairs AS MATERIALIZED (
        SELECT song_id, asset_id, s.title, e.title AS asset_title, composer, writers
        FROM ({CLEAN_CATALOG_EXACT}) s
        JOIN ({CLEAN_ASSETS_EXACT}) e ON {terms.tokens("composer")} = {terms.tokens("writers")}
        WHERE len({terms.tokens("composer")}) >= 2 AND s.title <> e.title
    )
    SELECT *
    FROM (SELECT *, {terms.token_set_score("title", "asset_title")} AS title_score FROM pairs)
    WHERE title_score >= 85
"""
