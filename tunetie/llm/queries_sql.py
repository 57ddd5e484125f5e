"""DuckDB SQL reference implementations of the corpus queries that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WORD = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

QUALITY_RULE_LEDGER = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, {_WORD}) AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM documents),
placed AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM placed WINDOW w AS (PARTITION BY row_no ORDER BY place)),
repeated AS (
    SELECT row_no, place FROM windows WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1),
repeats AS (
    SELECT row_no, count(DISTINCT place) AS covered
    FROM (SELECT row_no, place + unnest([0, 1, 2]) AS place FROM repeated) GROUP BY row_no),
measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        [n_words < 50,
         2 * n_repeat_words > n_words,
         n_words > 100000,
         word_chars NOT BETWEEN 2 * n_words AND 12 * n_words,
         10 * n_symbols > n_words,
         10 * n_dup_lines > 3 * len(lines),
         2 * len(regexp_extract_all(body, '\p{{Lu}}')) > word_chars,
         4 * len(regexp_extract_all(body, '!')) > n_words,
         5 * len([w FOR w IN words IF NOT regexp_matches(w, '\pL')]) > n_words,
         10 * len([l FOR l IN lines IF regexp_matches(l, '^[\s\v]*[-*•][\s\v]')]) > 9 * len(lines),
         10 * len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[\s\v]*$')]) > 3 * len(lines)
        ] AS fails
    FROM texts LEFT JOIN repeats USING (row_no)),
judged AS (
    SELECT *, list_where(
        ['too_short', 'repeated_phrases', 'too_long', 'odd_word_length', 'many_symbols',
         'repeated_lines', 'shouting', 'many_exclamations', 'few_letters', 'mostly_bullets',
         'many_ellipses'], fails) AS failed
    FROM measured)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    fails[1] OR fails[2] AS base_failed,
    NOT (base_failed OR fails[4] OR fails[5] OR fails[7]) AND len(failed) <= 1 AS kept,
    list_sum([fails[n + 1]::INT << n FOR n IN range(len(fails))])::BIGINT AS failure_bits,
    coalesce(array_to_string(failed, ','), '') AS failed_rules,
    'standard-1' AS policy
FROM judged
"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all({_LOWERED}, {_ALPHANUMERIC_WORD}) AS words
    FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item, regexp_extract_all({_LOWERED}, {_ALPHANUMERIC_WORD}) AS words,
        least(len(words), 10) AS width
    FROM benchmark),
windows AS (
    SELECT item, width,
        unnest([words[n:n + width - 1] FOR n IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0),
places AS (
    SELECT row_no, unnest(range(len(words))) AS place,
        unnest([words[n + 1:n + width] FOR n IN range(len(words))]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT row_no, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS item_list
    FROM (SELECT row_no, item, place + unnest(range(width)) AS word
          FROM places JOIN windows USING (phrase))
    GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_list, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
"""

NEAR_COPY_GROUPS = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, list_distinct(
        [array_to_string(words[n + 1:n + 3], ' ')
         FOR n IN range(greatest(len(words) - 2, least(len(words), 1)))]) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWERED}, {_WORD}) AS words FROM documents)),
postings AS (SELECT row_no, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.row_no AS source, b.row_no AS target
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.row_no, b.row_no, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached AS (
    SELECT row_no, doc_id AS other FROM sets
    UNION
    SELECT target, other FROM reached JOIN links ON source = row_no)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets
JOIN (SELECT row_no, min(other) AS component_id FROM reached GROUP BY row_no) USING (row_no)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(coalesce(html, '')) AS digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            (('0x' || substr(digest, n // 4 * 5 + 1, 5))::INT >> (15 - n % 4 * 5)) % 32 + 1]
         FOR n IN range(32)], '') AS payload_digest,
    if(page_id IS DISTINCT FROM original, 'revisit', 'response') AS record_type,
    if(page_id IS DISTINCT FROM original, original, NULL) AS refers_to
FROM payloads
"""
