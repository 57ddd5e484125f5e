"""DuckDB SQL equivalents of the queries on delivered files."""

from __future__ import annotations

from tunetie.queries import terms_sql as terms
from tunetie.queries.cleaning_sql import CLEAN_ASSETS_EXACT
from tunetie.queries.equal_titles_sql import WRITER_SCORE


def _records_sql(feed: str, separator: str, header_predicate: str) -> str:
    """Build SQL that parses records into `fields` and adds `header`, `accepted` and `is_good`."""
    field_pattern = f'("(?:[^"]|"")*"|[^"{separator}][^{separator}]*|){separator}'
    unquote_expr = """nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')"""
    return f"""
        WITH split AS (
            SELECT *, CASE WHEN regexp_full_match(raw_text || '{separator}', '(?:{field_pattern})+')
                THEN list_transform(
                    regexp_extract_all(raw_text || '{separator}', '{field_pattern}', 1),
                    lambda f: {unquote_expr}
                ) END AS fields
            FROM {feed}_csv
        )
        SELECT '{feed}' AS feed, split.*, header, coalesce({header_predicate}, false) AS accepted,
               coalesce(accepted AND record_no <> 0 AND len(fields) = len(header), false) AS is_good
        FROM split
        LEFT JOIN (SELECT file_id, fields AS header FROM split WHERE record_no = 0) USING (file_id)
    """


def _field_sql(column_name: str) -> str:
    return f"fields[list_position(header[2:], '{column_name}') + 1]"


CATALOG_RECORDS = _records_sql(
    "catalog", ",", "list_sort(header[2:4]) = ['COMPOSER', 'ISWC', 'Title']"
)
ASSET_RECORDS = _records_sql(
    "asset",
    ":",
    "list_sort(list_filter(header[2:], lambda h: h IN ('asset_id', 'title', 'writers')))"
    " = ['asset_id', 'title', 'writers']",
)
ALL_RECORDS = f"FROM ({CATALOG_RECORDS}) UNION ALL FROM ({ASSET_RECORDS})"

READ_CATALOG_FILES = f"""
    SELECT file_id, record_no, fields[1] AS song_id, {_field_sql("Title")} AS title,
           {_field_sql("COMPOSER")} AS composer, {_field_sql("ISWC")} AS iswc
    FROM ({CATALOG_RECORDS}) WHERE is_good
"""

READ_ASSET_FILES = f"""
    SELECT file_id, record_no, fields[1] AS row_label, {_field_sql("asset_id")} AS asset_id,
           {_field_sql("title")} AS title, {_field_sql("writers")} AS writers
    FROM ({ASSET_RECORDS}) WHERE is_good
"""

_NULL_TOKENS = "('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan')"
READ_WITH_NULL_TOKENS = f"""
    SELECT file_id, record_no,
           if(r.asset_id IN {_NULL_TOKENS}, NULL, r.asset_id) AS asset_id,
           if(r.title IN {_NULL_TOKENS}, NULL, r.title) AS title,
           if(r.writers IN {_NULL_TOKENS}, NULL, r.writers) AS writers,
           len(list_filter([r.asset_id, r.title, r.writers], lambda v: v IN {_NULL_TOKENS}))::INT
               AS tokens_nulled
    FROM ({READ_ASSET_FILES}) r
"""

VALIDATE_INPUT_FILES = f"""
    SELECT feed, file_id, accepted, count(*) FILTER (record_no <> 0) AS records,
           count(*) FILTER (is_good) AS good_records, records - good_records AS bad_records
    FROM ({ALL_RECORDS}) GROUP BY feed, file_id, accepted
"""

INFER_COLUMN_TYPES = rf"""
    WITH cells AS (
        SELECT feed, file_id, place::INT AS column_no, header[place] AS column_name,
               if(is_good, fields[place], NULL) AS v,
               regexp_full_match(v, '[+-]?[0-9]+') AS is_whole
        FROM (SELECT *, unnest(range(1, len(header) + 1)) AS place FROM ({ALL_RECORDS}))
        WHERE accepted
    )
    SELECT feed, file_id, column_no, column_name,
           CASE WHEN bool_and(is_whole) AND count(try_cast(v AS INT)) = count(v) THEN 'int'
                WHEN bool_and(is_whole) AND count(try_cast(v AS BIGINT)) = count(v) THEN 'bigint'
                WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
                    THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(v) AS value_count,
           count(*) FILTER (regexp_full_match(v, '0[0-9]+')) AS leading_zero_values
    FROM cells GROUP BY ALL
"""

QUARANTINE_BAD_RECORDS = f"""
    SELECT * FROM (
        SELECT feed, file_id, record_no,
               CASE WHEN NOT accepted THEN 'bad_header'
                    WHEN raw_text = '' THEN 'blank'
                    WHEN fields IS NULL THEN 'bad_quoting'
                    WHEN NOT is_good THEN 'field_count'
                    WHEN feed = 'asset' AND {_field_sql("asset_id")} IS NULL THEN 'no_asset_id'
                    WHEN {terms.exact_title("title")} IS NULL THEN 'no_title' END AS reason,
               raw_text
        FROM (
            SELECT *, if(feed = 'asset', {_field_sql("title")}, {_field_sql("Title")}) AS title
            FROM ({ALL_RECORDS}) WHERE record_no <> 0
        )
    )
    WHERE reason IS NOT NULL
"""

LINK_DELIVERED_FILES = f"""
    WITH songs(song_id, title, composer) AS (
        SELECT min(song_id), {terms.exact_title("title")}, {terms.exact_composer("composer")}
        FROM ({READ_CATALOG_FILES}) GROUP BY 2, 3
    ),
    assets(asset_id, title, writers) AS (
        SELECT min(asset_id), {terms.exact_title("title")}, {terms.exact_writers("writers")}
        FROM ({READ_ASSET_FILES}) WHERE asset_id IS NOT NULL GROUP BY 2, 3
    )
    SELECT if(composer || writers IS NULL, 'review', 'match') AS outcome,
           song_id, asset_id, title, composer, writers
    FROM songs JOIN assets USING (title)
    WHERE coalesce({WRITER_SCORE} >= 85, true)
"""

SORTED_TITLE_EXPORT = f"""
    SELECT row_number() OVER (ORDER BY title, asset_id, writers NULLS LAST) AS place, *
    FROM ({CLEAN_ASSETS_EXACT})
"""
