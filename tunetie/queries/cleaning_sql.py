"""DuckDB SQL equivalents of the cleaning queries."""

from __future__ import annotations

from tunetie.queries import terms_sql as terms
from tunetie.queries.terms_sql import TRIM_CHARS

# All input rows with text columns cleaned, before filtering and deduplication.
EXACT_SONG_ROWS = f"""
    SELECT song_id, {terms.exact_title("title")} AS title,
           {terms.exact_composer("composer")} AS composer, registered_at
    FROM song_catalog
"""
EXACT_ASSET_ROWS = f"""
    SELECT row_no, nullif(asset_id, '') AS asset_id, {terms.exact_title("title")} AS title,
           {terms.exact_writers("writers")} AS writers, listed_at
    FROM asset_export
"""
FUZZY_CUSTOM_ROWS = f"""
    SELECT nullif(custom_id, '') AS custom_id, {terms.fuzzy_title("title")} AS title,
           {terms.fuzzy_writers("composer")} AS composer
    FROM custom_catalog
"""
FUZZY_ASSET_ROWS = f"""
    SELECT row_no, nullif(asset_id, '') AS asset_id, {terms.fuzzy_title("title")} AS title,
           {terms.fuzzy_writers("writers")} AS writers
    FROM asset_export
"""

USABLE_SONGS = f"SELECT * FROM ({EXACT_SONG_ROWS}) WHERE title IS NOT NULL"
USABLE_EXACT_ASSETS = (
    f"SELECT * FROM ({EXACT_ASSET_ROWS}) WHERE asset_id || title IS NOT NULL"
)
USABLE_FUZZY_ASSETS = f"""
    SELECT * FROM ({FUZZY_ASSET_ROWS}) WHERE asset_id || title || writers IS NOT NULL
"""

CLEAN_CATALOG_EXACT = f"""
    SELECT min(song_id) AS song_id, title, composer FROM ({USABLE_SONGS}) GROUP BY ALL
"""

CLEAN_ASSETS_EXACT = f"""
    SELECT min(asset_id) AS asset_id, title, writers FROM ({USABLE_EXACT_ASSETS}) GROUP BY ALL
"""

CLEAN_CATALOG_FUZZY = f"""
    SELECT min(custom_id) AS custom_id, title, composer
    FROM ({FUZZY_CUSTOM_ROWS}) WHERE title || composer IS NOT NULL GROUP BY ALL
"""

CLEAN_ASSETS_FUZZY = f"""
    SELECT min(asset_id) AS asset_id, title, writers FROM ({USABLE_FUZZY_ASSETS}) GROUP BY ALL
"""

SONG_CATALOG_BY_FUZZY_RULES = f"""
    SELECT min(song_id) AS song_id, title, composer
    FROM (
        SELECT song_id, {terms.fuzzy_title("title")} AS title,
               {terms.fuzzy_writers("composer")} AS composer
        FROM song_catalog
    )
    WHERE title || composer IS NOT NULL GROUP BY ALL
"""

STRIP_IN_ORDER = """
    SELECT row_no,
           trim(trim(trim(title, ' '), chr(9)), chr(10)) AS title,
           trim(trim(trim(writers, ' '), chr(9)), chr(10)) AS writers
    FROM asset_export
"""

REPLACE_WHOLE_VALUE = """
    SELECT song_id, if(title = '"', '', title) AS title, coalesce(title = '"', false) AS replaced
    FROM song_catalog
"""

_TEXT_COLUMNS = [
    ("song_catalog", "title"),
    ("song_catalog", "composer"),
    ("custom_catalog", "title"),
    ("custom_catalog", "composer"),
    ("asset_export", "title"),
    ("asset_export", "writers"),
]

RAW_TEXTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS v FROM {table}"
    for table, column in _TEXT_COLUMNS
)

INPUT_TEXT_PROFILE = " UNION ALL ".join(rf"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) FILTER (v IS NULL) AS null_values,
           count(*) FILTER (regexp_full_match(v, '[ \t\n]*')) AS blank_values,
           count(*) FILTER (regexp_matches(v, '\A[ \t\n]|[ \t\n]\z')) AS padded_values,
           count(*) FILTER (regexp_matches(v, '[^\x00-\x7F]')) AS non_ascii_values,
           count(*) FILTER (contains(v, '?')) AS question_values,
           count(DISTINCT v) AS distinct_values,
           max(length(v))::INT AS max_length
    FROM (SELECT {column} AS v FROM {table})
    """ for table, column in _TEXT_COLUMNS)

CLEANING_RULE_EFFECTS = f"""
    SELECT table_name, column_name, count(v) AS value_count, effect.key AS rule,
           count(*) FILTER (effect.value IS DISTINCT FROM v) AS changed_values,
           count(*) FILTER (v <> '' AND coalesce(effect.value, '') = '') AS emptied_values
    FROM (
        SELECT *, unnest(map_entries(MAP {{
            'uppercase': {terms.upper("v")},
            'trim_spaces': trim(v, ' '),
            'strip_chars': trim(v, {TRIM_CHARS}),
            'strip_in_order': trim(trim(trim(v, ' '), chr(9)), chr(10)),
            'remove_tabs_newlines': translate(v, chr(9) || chr(10), ''),
            'remove_double_quotes': replace(v, '"', ''),
            'remove_apostrophes': replace(v, '''', ''),
            'remove_hyphens_pipes': translate(v, '-|', ''),
            'remove_question_marks': replace(v, '?', ''),
            'collapse_spaces': trim(regexp_replace(v, ' +', ' ', 'g'), ' '),
            'replace_lone_quote': if(v = '"', '', v),
            'placeholders_to_null': if(v <> '' AND list_contains({terms.MISSING_WRITER_VALUES}, v), NULL, v),
            'empty_to_null': nullif(v, ''),
            'remove_phrases': {terms.without_unknown_writer("v")},
            'remove_bracketed_notes': {terms.without_notes("v")}
        }})) AS effect
        FROM ({RAW_TEXTS})
    )
    GROUP BY ALL
"""


def _funnel_sql(
    job: str,
    source_sql: str,
    writer_col: str,
    no_id: str = "false",
    no_writer: str = "false",
) -> str:
    return f"""
        SELECT '{job}' AS job, count(*) AS input_rows,
               count(*) FILTER (fault = 'id') AS no_id,
               count(*) FILTER (fault = 'title') AS no_title,
               count(*) FILTER (fault = 'writer') AS no_writer,
               count(*) FILTER (fault IS NULL AND nth > 1) AS duplicates,
               count(*) FILTER (fault IS NULL AND nth = 1) AS kept
        FROM (
            SELECT CASE WHEN {no_id} THEN 'id' WHEN title IS NULL THEN 'title'
                        WHEN {no_writer} THEN 'writer' END AS fault,
                   row_number() OVER (PARTITION BY title, {writer_col}, fault) AS nth
            FROM ({source_sql})
        )
    """


_NO_ID = "asset_id IS NULL"
CLEANING_FUNNEL = " UNION ALL ".join(
    [
        _funnel_sql("clean_catalog_exact", EXACT_SONG_ROWS, "composer"),
        _funnel_sql("clean_assets_exact", EXACT_ASSET_ROWS, "writers", _NO_ID),
        _funnel_sql(
            "clean_catalog_fuzzy",
            FUZZY_CUSTOM_ROWS,
            "composer",
            no_writer="composer IS NULL",
        ),
        _funnel_sql(
            "clean_assets_fuzzy", FUZZY_ASSET_ROWS, "writers", _NO_ID, "writers IS NULL"
        ),
    ]
)

DUPLICATE_ID_CROSSWALK = f"""
    SELECT DISTINCT * FROM (
        SELECT 'song' AS side, song_id::VARCHAR AS dropped_id,
               (min(song_id) OVER (PARTITION BY title, composer))::VARCHAR AS kept_id
        FROM ({USABLE_SONGS})
        UNION ALL
        SELECT 'asset', asset_id, min(asset_id) OVER (PARTITION BY title, writers)
        FROM ({USABLE_EXACT_ASSETS})
    )
    WHERE dropped_id <> kept_id
"""

CONFLICTING_IDS = f"""
    SELECT side, record_id, count(*) AS variants, count(DISTINCT title) AS titles
    FROM (
        SELECT 'song' AS side, song_id::VARCHAR AS record_id, title, composer FROM ({USABLE_SONGS})
        UNION
        SELECT 'asset', asset_id, title, writers FROM ({USABLE_EXACT_ASSETS})
    )
    GROUP BY ALL HAVING count(*) > 1
"""

TITLE_FANOUT = f"""
    SELECT title, count(DISTINCT [composer]) AS songs, count(DISTINCT [writers]) AS assets,
           count(*) AS pairs, count(composer || writers) AS scored_pairs,
           count(*) / sum(count(*)) OVER () AS pair_share
    FROM ({CLEAN_CATALOG_EXACT}) JOIN ({CLEAN_ASSETS_EXACT}) USING (title)
    GROUP BY title
"""

PLACEHOLDER_WRITER_CANDIDATES = f"""
    SELECT side,
           (row_number() OVER (PARTITION BY side ORDER BY titles DESC, writer_text))::INT AS place,
           writer_text, titles
    FROM (
        SELECT 'song' AS side, composer AS writer_text, count(DISTINCT title) AS titles
        FROM ({CLEAN_CATALOG_EXACT}) GROUP BY composer
        UNION ALL
        SELECT 'asset', writers, count(DISTINCT title) FROM ({CLEAN_ASSETS_EXACT}) GROUP BY writers
    )
    WHERE writer_text IS NOT NULL
    QUALIFY place <= 100
"""
