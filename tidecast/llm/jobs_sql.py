"""DuckDB SQL equivalent of the contamination report."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM split
), ahead AS (
    SELECT is_item, id, n_words, pos,
        list(word) OVER (PARTITION BY is_item, id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM placed
), item_windows AS (
    SELECT id AS item_id, words, len(words) AS width FROM ahead WHERE is_item AND (pos = 1 OR len(words) = 13)
), hits AS (
    SELECT d.id AS doc_id, w.item_id, unnest(range(d.pos, d.pos + w.width)) AS pos
    FROM (SELECT id, pos, words[1:width] AS words FROM ahead, (SELECT DISTINCT width FROM item_windows)
          WHERE NOT is_item) d
    JOIN item_windows w USING (words)
), summed AS (
    SELECT doc_id, count(DISTINCT pos) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN summed ON id = doc_id WHERE NOT is_item
"""
