"""DuckDB expression builders shared by the SQL query definitions."""

from __future__ import annotations

TRIM_CHARS = "' ' || chr(9) || chr(10)"
MISSING_WRITER_VALUES = "['', 'UNKNOWN', 'UNKNOWN WRITER', 'UNKNOWN WRITER (999990)']"


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within the expression `body`."""
    return f"list_transform([{value}], lambda {name}: {body})[1]"


def upper(text: str) -> str:
    """Convert to uppercase. DuckDB maps characters one to one, so expand the sharp s first."""
    return f"upper(replace({text}, 'ß', 'SS'))"


def exact_title(text: str) -> str:
    """Normalize a title using the equal-title flow's rules."""
    return f"""nullif(trim(translate({upper(text)}, '"-|', ''), {TRIM_CHARS}), '')"""


def exact_composer(text: str) -> str:
    """Normalize a composer using the equal-title flow's rules."""
    stripped = f"trim({upper(text)}, {TRIM_CHARS})"
    return f"CASE WHEN NOT list_contains({MISSING_WRITER_VALUES}, {stripped}) THEN {stripped} END"


def exact_writers(text: str) -> str:
    """Normalize an asset's writers using the equal-title flow's rules."""
    return exact_composer(f"replace({text}, '?', '')")


def fuzzy_title(text: str) -> str:
    """Normalize a title using the near-title flow's rules."""
    stripped = f"""translate({upper(text)}, chr(9) || chr(10) || '"''-|', '')"""
    return f"nullif(trim(regexp_replace({stripped}, ' +', ' ', 'g'), ' '), '')"


def without_unknown_writer(text: str) -> str:
    """Remove unknown-writer placeholders from an uppercase string."""
    return rf"regexp_replace({text}, '\bUNKNOWN WRITER\b( \(999990\))?', '', 'g')"


def fuzzy_writers(text: str) -> str:
    """Normalize a writer string using the near-title flow's rules."""
    names = upper(f"translate({text}, chr(9) || chr(10), '')")
    return f"nullif(trim({without_unknown_writer(names)}, ' '), '')"


def without_notes(text: str) -> str:
    """Remove bracketed annotations from a title."""
    return rf"regexp_replace({text}, ' *(\([^()\[\]]*\)|\[[^()\[\]]*\])', '', 'g')"


def tokens(text: str) -> str:
    """Split a string into sorted, distinct tokens."""
    normalized = rf"lower(regexp_replace({text}, '[^\x00-\x7F]', '', 'g'))"
    return f"list_sort(list_distinct(regexp_extract_all({normalized}, '[a-z0-9_]+')))"


def credited_names(text: str) -> str:
    """Extract the distinct names from a cleaned writer string."""
    names = f"list_transform(regexp_split_to_array({text}, '[/;|&]'), lambda n: trim(n, {TRIM_CHARS}))"
    return f"list_filter(list_distinct({names}), lambda n: NOT list_contains({MISSING_WRITER_VALUES}, n))"


def subsequence_length(left: str, right: str) -> str:
    """Compute the LCS length by tracking the earliest end position in `right` for each length."""
    match_offset = (
        f"nullif(instr(substr({right}, ends[k] + 1), substr({left}, place[1], 1)), 0)"
    )
    earliest_end = f"least(ends[k + 1], ends[k] + {match_offset})"
    next_ends = f"list_transform(range(1, len(ends) + 1), lambda k: {earliest_end})"
    return (
        f"(len(list_reduce(list_transform(range(length({left}) + 1), lambda p: [p]),"
        f" lambda ends, place: [0] || list_filter({next_ends}, lambda e: e IS NOT NULL))) - 1)"
    )


def token_set_score(left: str, right: str) -> str:
    """Compute the token-set score directly from its definition."""
    intersection = "list_filter(t.a, lambda w: list_contains(t.b, w))"
    token_strings = f"""{{
        z: array_to_string({intersection}, ' '),
        x: array_to_string({intersection} || list_filter(t.a, lambda w: NOT list_contains(t.b, w)), ' '),
        y: array_to_string({intersection} || list_filter(t.b, lambda w: NOT list_contains(t.a, w)), ' ')
    }}"""
    max_ratio = f"""greatest(
        200 * length(u.z) / (length(u.z) + length(u.x)),
        200 * length(u.z) / (length(u.z) + length(u.y)),
        200 * {subsequence_length("u.x", "u.y")} / (length(u.x) + length(u.y))
    )"""
    score = f"CASE WHEN t.a = [] OR t.b = [] THEN 0 ELSE {let('u', token_strings, max_ratio)} END"
    ratio = let("t", f"{{a: {tokens(left)}, b: {tokens(right)}}}", score)
    rounded = let("ratio", ratio, "round_even(ratio, 0)")
    return (
        f"CASE WHEN {left} IS NOT NULL AND {right} IS NOT NULL THEN {rounded}::INT END"
    )


def edit_distance(left: str, right: str) -> str:
    """Compute the Levenshtein distance in code points.

    DuckDB counts bytes, so pairs with non-ASCII characters are remapped to ASCII first.
    """
    combined = f"{left} || {right}"
    alphabet = f"array_to_string(list_distinct(string_split({combined}, '')), '')"
    ascii_chars = (
        "array_to_string(list_transform(range(1, 128), lambda c: chr(c::INT)), '')"
    )
    remapped = ", ".join(
        f"translate({text}, alphabet, {ascii_chars})" for text in (left, right)
    )
    return f"""(CASE WHEN strlen({combined}) = length({combined}) THEN levenshtein({left}, {right})
        ELSE {let("alphabet", alphabet, f"levenshtein({remapped})")} END)::INT"""


def near_texts(left: str, right: str, max_distance: int) -> str:
    """Select all pairs (a, b, distance) of two one-column relations within `max_distance` edits."""
    return f"""
        SELECT * FROM (
            SELECT a, b, {edit_distance("a", "b")} AS distance
            FROM (SELECT DISTINCT * FROM ({left})) l(a)
            JOIN (SELECT DISTINCT * FROM ({right})) r(b)
              ON length(b) BETWEEN length(a) - {max_distance} AND length(a) + {max_distance}
        ) WHERE distance <= {max_distance}
    """


def components(nodes: str, edges: str) -> str:
    """Compute the connected components of the one-column relation `nodes` over `edges`.

    Each `node` is labelled with `root`, the smallest node in its component.
    """
    return f"""
        WITH RECURSIVE one_way(a, b) AS MATERIALIZED ({edges}),
        both_ways AS MATERIALIZED (SELECT a, b FROM one_way UNION SELECT b, a FROM one_way),
        reach(node, other) AS (
            SELECT n, n FROM ({nodes}) nodes(n)
            UNION
            SELECT node, b FROM reach JOIN both_ways ON a = other
        )
        SELECT node, min(other) AS root FROM reach GROUP BY node
    """
