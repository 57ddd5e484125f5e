"""DuckDB SQL equivalents of the learning queries that have a unique expected result."""

from __future__ import annotations

from tunetie.queries import terms_sql as terms
from tunetie.queries.cleaning_sql import CLEAN_CATALOG_EXACT
from tunetie.queries.equal_titles_sql import SCORED_CANDIDATES, WRITER_SCORE

LEARN_SCORE_THRESHOLD = f"""
    WITH scored AS MATERIALIZED (SELECT is_match, {WRITER_SCORE} AS score FROM pair_reviews),
    errors AS (
        SELECT cut::INT AS minimum,
               (SELECT count(*) FROM scored WHERE is_match AND score >= cut) AS true_accepts,
               (SELECT count(*) FROM scored WHERE NOT is_match AND score >= cut) AS false_accepts,
               (SELECT count(*) FROM scored WHERE is_match AND score < cut) AS missed
        FROM range(101) cuts(cut)
    )
    SELECT *, row_number() OVER (ORDER BY f1 DESC, minimum DESC) = 1 AS is_best
    FROM (
        SELECT *, 2 * true_accepts / greatest(2 * true_accepts + false_accepts + missed, 1) AS f1
        FROM errors
    )
"""


def _likelihood_sql(probs_col: str) -> str:
    return f"list_product([if(tests[i], {probs_col}[i], 1 - {probs_col}[i]) FOR i IN range(1, 5)])"


def _agreement_rates_sql(weight: str) -> str:
    rates = (
        f"(sum(if(tests[{i}], {weight}, 0)) + 1) / (sum({weight}) + 2)"
        for i in range(1, 5)
    )
    return f"[{', '.join(rates)}]"


_POSTERIOR = f"p * {_likelihood_sql('m')} / (p * {_likelihood_sql('m')} + (1 - p) * {_likelihood_sql('u')})"

UNSUPERVISED_MATCH_MODEL = f"""
    WITH RECURSIVE tested AS MATERIALIZED (
        SELECT song_id, asset_id, title, composer, writers, [
            score >= 85,
            list_has_any({terms.tokens("composer")}, {terms.tokens("writers")}),
            unicode(composer) = unicode(writers),
            songs = 1
        ] AS tests
        FROM ({SCORED_CANDIDATES})
        JOIN (SELECT title, count(*) AS songs FROM ({CLEAN_CATALOG_EXACT}) GROUP BY title)
            USING (title)
        WHERE composer || writers IS NOT NULL
    ),
    fit(updates, p, m, u) AS (
        SELECT 0, 0.1::DOUBLE, [0.9, 0.9, 0.9, 0.9]::DOUBLE[], [0.1, 0.1, 0.1, 0.1]::DOUBLE[]
        UNION ALL
        SELECT updates + 1, (sum(chance) + 1) / (count(*) + 2),
               {_agreement_rates_sql("chance")}, {_agreement_rates_sql("1 - chance")}
        FROM (SELECT updates, tests, {_POSTERIOR} AS chance FROM fit JOIN tested ON updates < 20)
        GROUP BY updates
    )
    SELECT tested.* EXCLUDE (tests), {_POSTERIOR} AS probability
    FROM tested JOIN fit ON updates = 20
"""


def _stages_sql(
    flow: str, text_exprs: str, title_predicate: str, writer_predicate: str
) -> str:
    return f"""
        SELECT '{flow}' AS flow, is_match,
               CASE WHEN song IS NULL OR asset IS NULL THEN 'no_title'
                    WHEN NOT {title_predicate} THEN 'titles_differ'
                    WHEN composer IS NULL OR writers IS NULL THEN 'no_writer'
                    WHEN NOT {writer_predicate} THEN 'writers_differ' ELSE 'accepted' END AS stage
        FROM (SELECT is_match, {text_exprs} FROM verdicts)
            cleaned(is_match, song, asset, composer, writers)
    """


_EXACT_STAGES = _stages_sql(
    "exact",
    f"{terms.exact_title('song_title')}, {terms.exact_title('asset_title')},"
    f" {terms.exact_composer('composer')}, {terms.exact_writers('writers')}",
    "song = asset",
    f"{terms.token_set_score('composer', 'writers')} >= 85",
)
_FUZZY_STAGES = _stages_sql(
    "fuzzy",
    f"{terms.fuzzy_title('song_title')}, {terms.fuzzy_title('asset_title')},"
    f" {terms.fuzzy_writers('composer')}, {terms.fuzzy_writers('writers')}",
    f"{terms.edit_distance('song', 'asset')} <= 2",
    f"{terms.edit_distance('composer', 'writers')} <= 15",
)

AUDIT_FLOWS_AGAINST_REVIEWS = f"""
    WITH verdicts AS MATERIALIZED (
        SELECT * FROM pair_reviews WHERE is_match IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY song_id, asset_id ORDER BY reviewed_at DESC, review_id DESC
        ) = 1
    )
    SELECT flow, stage,
           count(*) FILTER (is_match) AS true_pairs, count(*) FILTER (NOT is_match) AS false_pairs,
           true_pairs / nullif((SELECT count(*) FROM verdicts WHERE is_match), 0) AS true_share,
           true_pairs / nullif(true_pairs + false_pairs, 0) AS true_rate
    FROM unnest(['exact', 'fuzzy']) flows(flow)
    CROSS JOIN unnest(['no_title', 'titles_differ', 'no_writer', 'writers_differ', 'accepted'])
        stages(stage)
    LEFT JOIN ({_EXACT_STAGES} UNION ALL {_FUZZY_STAGES}) USING (flow, stage)
    GROUP BY flow, stage
"""
