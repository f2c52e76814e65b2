"""Plain DuckDB statements for the corpus reports that SQL can state. The tests compare the queries with them."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0),
windows AS (
    SELECT id, is_item, width, unnest(range(len(words) - width + 1)) AS start,
           unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 10)),
hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS word
    FROM windows d JOIN windows i USING (phrase) WHERE i.is_item AND NOT d.is_item)
SELECT id AS doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
"""

IDENTICAL_LINE_COUNTS = r"""
WITH lines AS (
    SELECT doc_id, trim(unnest(parts), E' \t\r') AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
repeats AS (
    SELECT doc_id, line_no FROM lines WHERE line != ''
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY doc_id, line_no) > 1)
SELECT doc_id, count(line_no) AS n_exact FROM documents LEFT JOIN repeats USING (doc_id) GROUP BY doc_id
"""

# Whichever sources are taken as full, what is left per unit of weight is at most the true level.
SOURCE_TARGETS = r"""
WITH sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes GROUP BY source),
levels AS (
    SELECT (1.5::DOUBLE * sum(source_size) OVER () - 2 * coalesce(sum(source_size) OVER fuller, 0))
           / (sum(weight) OVER () - coalesce(sum(weight) OVER fuller, 0)) AS level
    FROM sources
    WINDOW fuller AS (ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
"""
