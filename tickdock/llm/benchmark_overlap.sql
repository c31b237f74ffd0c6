WITH texts AS (
    SELECT 'document' AS kind, row_number() OVER () AS row_no, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', row_number() OVER (), item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT kind, row_no, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE kind = 'item' AND len(words) > 0
), windows AS MATERIALIZED (
    SELECT kind, row_no, id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[p:p + width - 1], ' ')
                FOR p IN range(1, len(words) - width + 2)]) AS phrase
    FROM split JOIN widths ON kind = 'document' OR width = least(len(words), 10)
), hits AS (
    SELECT d.row_no, i.id::VARCHAR AS item, unnest(range(d.place, d.place + d.width)) AS word
    FROM windows d JOIN windows i USING (phrase)
    WHERE d.kind = 'document' AND i.kind = 'item'
), counted AS (
    SELECT row_no, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN counted USING (row_no)
WHERE kind = 'document'
