WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
widths AS (SELECT DISTINCT least(len(words), 13) AS width FROM texts WHERE doc_id IS NULL AND len(words) > 0),
passages AS (
    SELECT doc_id, item_id, width, unnest(generate_series(1, len(words) - width + 1)) AS start,
           unnest([array_to_string(words[i : i + width - 1], ' ')
                   FOR i IN generate_series(1, len(words) - width + 1)]) AS passage
    FROM texts JOIN widths ON doc_id IS NOT NULL OR width = least(len(words), 13)
),
hits AS (
    SELECT own.doc_id, item.item_id::VARCHAR AS item, unnest(range(own.start, own.start + own.width)) AS place
    FROM (FROM passages WHERE doc_id IS NOT NULL) own JOIN (FROM passages WHERE doc_id IS NULL) item USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
