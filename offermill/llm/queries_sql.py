"""DuckDB equivalents of the `queries` that can be expressed in SQL."""

_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORDS = (
    rf"regexp_extract_all(translate(text, {_LOWER}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, coalesce({_WORDS}, []) AS words FROM documents),
    items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
    windows AS (
        SELECT item_id, width, unnest(list_transform(range(len(words) - width + 1),
            lambda skip: array_to_string(words[skip + 1 : skip + width], ' '))) AS stretch
        FROM items WHERE width > 0),
    places AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
    ahead AS (
        SELECT doc_id, place, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
        FROM places),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item_id, unnest(range(place, place + width)) AS place
        FROM (SELECT *, array_to_string(words[:width], ' ') AS stretch
              FROM ahead, (SELECT DISTINCT width FROM windows))
        JOIN windows USING (width, stretch)),
    found AS (
        SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
            string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
        FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)"""

REPEATED_LINES = rf"""
WITH texts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
    numbered AS (
        SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM texts),
    keyed AS (
        SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'), {_LOWER}) AS key
        FROM numbered),
    judged AS (
        SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS is_dropped
        FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id"""
