"""DuckDB SQL equivalents of the clustering queries."""

from __future__ import annotations

from tunetie.queries import terms_sql as terms
from tunetie.queries.cleaning_sql import (
    CLEAN_ASSETS_EXACT,
    CLEAN_ASSETS_FUZZY,
    CLEAN_CATALOG_EXACT,
)
from tunetie.queries.equal_titles_sql import CONFIDENT_MATCHES
from tunetie.queries.near_titles_sql import CATALOG_NEAR_DUPLICATES, LINK_TWO_CATALOGS

_SONGS_SHARING_ASSET = (
    "SELECT x.song_id, y.song_id FROM matches x JOIN matches y USING (asset_id)"
)
MATCH_CLUSTERS = f"""
    WITH matches AS MATERIALIZED ({CONFIDENT_MATCHES}),
    roots AS ({terms.components("SELECT song_id FROM matches", _SONGS_SHARING_ASSET)}),
    members AS (
        SELECT 'song' AS side, node::VARCHAR AS member_id, root AS cluster_id FROM roots
        UNION
        SELECT 'asset', asset_id, root FROM matches JOIN roots ON node = song_id
    )
    SELECT *, count(*) FILTER (side = 'song') OVER (PARTITION BY cluster_id) AS cluster_songs,
           count(*) FILTER (side = 'asset') OVER (PARTITION BY cluster_id) AS cluster_assets
    FROM members
"""

_DUPLICATE_IDS = f"SELECT song_id, other_song_id FROM ({CATALOG_NEAR_DUPLICATES})"
CATALOG_WORK_CLUSTERS = f"""
    WITH songs AS MATERIALIZED ({CLEAN_CATALOG_EXACT}),
    roots AS MATERIALIZED ({terms.components("SELECT song_id FROM songs", _DUPLICATE_IDS)}),
    titles AS (
        SELECT root, title FROM songs JOIN roots ON node = song_id GROUP BY root, title
        QUALIFY row_number() OVER (PARTITION BY root ORDER BY count(*) DESC, title) = 1
    )
    SELECT node AS song_id, root AS work_id, count(*) OVER (PARTITION BY root) AS work_songs,
           title AS work_title
    FROM roots JOIN titles USING (root)
"""


def _spelling_clusters_sql(
    counts_sql: str, text: str, canonical_col: str, max_distance: int
) -> str:
    eligible = "SELECT spelling FROM spellings WHERE length(spelling) >= 8"
    edges = f"SELECT a, b FROM ({terms.near_texts(eligible, eligible, max_distance)}) WHERE a < b"
    return f"""
        WITH spellings(spelling, uses) AS MATERIALIZED ({counts_sql})
        SELECT spelling AS {text}, uses,
               first(spelling) OVER (PARTITION BY root ORDER BY uses DESC, spelling) AS {canonical_col},
               count(*) OVER (PARTITION BY root) AS variants
        FROM spellings
        JOIN ({terms.components("SELECT spelling FROM spellings", edges)}) ON node = spelling
    """


_TITLE_COUNTS = f"SELECT title, count(*) FROM ({CLEAN_ASSETS_FUZZY}) GROUP BY title"
TITLE_VARIANT_CLUSTERS = _spelling_clusters_sql(
    _TITLE_COUNTS, "title", "canonical_title", 2
)

_NAME_COUNTS = f"""
    SELECT name, count(*)
    FROM (
        SELECT unnest({terms.credited_names("composer")}) AS name FROM ({CLEAN_CATALOG_EXACT})
        UNION ALL
        SELECT unnest({terms.credited_names("writers")}) FROM ({CLEAN_ASSETS_EXACT})
    )
    GROUP BY name
"""
WRITER_SPELLING_CLUSTERS = _spelling_clusters_sql(
    _NAME_COUNTS, "writer_name", "canonical_name", 1
)

ONE_TO_ONE_CATALOG_LINKS = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT *,
               row_number() OVER (ORDER BY title_distance, score DESC, song_id, custom_id) AS turn
        FROM ({LINK_TWO_CATALOGS})
    ),
    visit(turn, is_kept, songs, customs) AS (
        SELECT 0::BIGINT, false, []::BIGINT[], []::VARCHAR[]
        UNION ALL
        SELECT links.turn,
               NOT (list_contains(songs, song_id) OR list_contains(customs, custom_id)) AS is_free,
               if(is_free, songs || [song_id], songs),
               if(is_free, customs || [custom_id], customs)
        FROM visit JOIN links ON links.turn = visit.turn + 1
    )
    SELECT song_id, custom_id, title_distance, score
    FROM links JOIN visit USING (turn) WHERE is_kept
"""
