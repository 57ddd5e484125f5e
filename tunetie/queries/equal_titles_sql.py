"""DuckDB SQL equivalents of the exact title matching queries."""

from __future__ import annotations

from collections.abc import Callable

from tunetie.queries import terms_sql as terms
from tunetie.queries.cleaning_sql import CLEAN_ASSETS_EXACT, CLEAN_CATALOG_EXACT

WRITER_SCORE = terms.token_set_score("composer", "writers")

CANDIDATES = f"""
    SELECT song_id, asset_id, title, composer, writers
    FROM ({CLEAN_CATALOG_EXACT}) JOIN ({CLEAN_ASSETS_EXACT}) USING (title)
"""

SCORED_CANDIDATES = f"""
    SELECT song_id, {WRITER_SCORE} AS score, asset_id, title, composer, writers FROM ({CANDIDATES})
"""

CONFIDENT_MATCHES = (
    f"SELECT * EXCLUDE (score) FROM ({SCORED_CANDIDATES}) WHERE score >= 85"
)

REVIEW_QUEUE = f"SELECT * FROM ({CANDIDATES}) WHERE composer IS NULL OR writers IS NULL"

MARK_MISSING_WRITER_SCORES = f"""
    SELECT * EXCLUDE (score),
           if(composer IS NULL OR writers IS NULL, 0, score) AS match_ratio,
           if(composer IS NULL OR writers IS NULL, 110, score) AS review_ratio
    FROM ({SCORED_CANDIDATES})
"""

SCORE_WITH_CUSTOM_FUNCTION = f"""
    SELECT song_id,
           CASE WHEN a IS NOT NULL AND b IS NOT NULL
                THEN 100 * len(list_intersect(a, b)) // greatest(len(list_distinct(a || b)), 1)
           END::INT AS score,
           asset_id, title, composer, writers
    FROM (
        SELECT *, {terms.tokens("composer")} AS a, {terms.tokens("writers")} AS b
        FROM ({CANDIDATES})
    )
"""

RARITY_WEIGHTED_WRITER_SCORES = f"""
    WITH corpus AS (
        SELECT composer AS text FROM ({CLEAN_CATALOG_EXACT}) WHERE composer IS NOT NULL
        UNION ALL
        SELECT writers FROM ({CLEAN_ASSETS_EXACT}) WHERE writers IS NOT NULL
    ),
    squares AS (
        SELECT DISTINCT text, token,
               ln(1 + (SELECT count(*) FROM corpus) / count(*) OVER (PARTITION BY token)) ** 2
                   AS square
        FROM (SELECT text, unnest({terms.tokens("text")}) AS token FROM corpus)
    ),
    norms AS (SELECT text, sum(square) AS total FROM squares GROUP BY text),
    pairs AS (SELECT * FROM ({CANDIDATES}) WHERE composer || writers IS NOT NULL),
    shared AS (
        SELECT title, composer, writers, sum(x.square) AS total
        FROM pairs JOIN squares x ON x.text = composer
        JOIN squares y ON y.text = writers AND y.token = x.token
        GROUP BY ALL
    )
    SELECT pairs.*, coalesce(shared.total / sqrt(x.total * y.total), 0) AS similarity
    FROM pairs LEFT JOIN shared USING (title, composer, writers)
    LEFT JOIN norms x ON x.text = composer
    LEFT JOIN norms y ON y.text = writers
"""


def _matches_with_rules_sql(
    title_rule: Callable[[str], str], writer_rule: Callable[[str], str]
) -> str:
    return f"""
        WITH songs AS (
            SELECT min(song_id) AS song_id, {terms.exact_title(title_rule("c.title"))} AS title,
                   {terms.exact_composer(writer_rule("c.composer"))} AS composer
            FROM song_catalog c GROUP BY 2, 3
        ),
        assets AS (
            SELECT min(asset_id) AS asset_id, {terms.exact_title(title_rule("e.title"))} AS title,
                   {terms.exact_writers(writer_rule("e.writers"))} AS writers
            FROM asset_export e WHERE e.asset_id <> '' GROUP BY 2, 3
        )
        SELECT * FROM (
            SELECT song_id, asset_id, title, composer, writers, {WRITER_SCORE} AS score
            FROM songs JOIN assets USING (title)
        )
        WHERE score >= 85
    """


MATCHES_IGNORING_ACCENTS = _matches_with_rules_sql(
    "strip_accents({})".format, "strip_accents({})".format
)

MATCHES_IGNORING_QUESTION_MARKS = _matches_with_rules_sql(
    "replace({}, '?', '')".format, "replace({}, '?', '')".format
)

MATCHES_IGNORING_VERSION_NOTES = _matches_with_rules_sql(terms.without_notes, str)

MULTI_CATALOG_MATCHES = f"""
    WITH songs(catalog_name, catalog_id, title, composer) AS (
        SELECT 'song_catalog', song_id::VARCHAR, title, composer FROM ({CLEAN_CATALOG_EXACT})
        UNION ALL
        SELECT 'custom_catalog', min(nullif(custom_id, '')), {terms.exact_title("title")},
               {terms.exact_composer("composer")}
        FROM custom_catalog GROUP BY 3, 4
    )
    SELECT * FROM (
        SELECT catalog_name, catalog_id, asset_id, title, composer, writers, {WRITER_SCORE} AS score
        FROM songs JOIN ({CLEAN_ASSETS_EXACT}) USING (title)
    )
    WHERE score >= 85
"""
