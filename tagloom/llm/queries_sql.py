"""DuckDB SQL equivalents of the reports in `queries`, used to cross-check their results."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT doc_id, NULL::VARCHAR AS item_id, true AS is_document, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, false, text FROM benchmark
), split AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), items AS (
    SELECT item_id, words, least(len(words), 10) AS width
    FROM split WHERE NOT is_document AND len(words) > 0
), windows AS (
    SELECT item_id, unnest([
        array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)
    ]) AS run
    FROM items
), runs AS (
    SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS start, unnest([
        array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)
    ]) AS run
    FROM split, (SELECT DISTINCT width FROM items) WHERE is_document
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
    FROM runs JOIN windows USING (run)
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (doc_id) WHERE is_document
"""
