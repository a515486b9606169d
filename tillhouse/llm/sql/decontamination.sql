WITH split_documents AS MATERIALIZED (
    SELECT
        row_number() OVER () AS number,
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM documents
),
split_items AS (
    SELECT
        item_id::VARCHAR AS item_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words,
        least(len(words), 13) AS size
    FROM benchmark
),
item_windows AS (
    SELECT
        item_id,
        size,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)])
            AS phrase
    FROM split_items
    WHERE size > 0
),
document_windows AS (
    SELECT
        number,
        size,
        unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)])
            AS phrase
    FROM split_documents, (SELECT DISTINCT size FROM item_windows)
),
hit_words AS (
    SELECT number, item_id, unnest(range(start, start + size)) AS word
    FROM document_windows JOIN item_windows USING (size, phrase)
),
hits AS (
    SELECT
        number,
        count(DISTINCT word) AS n_hit,
        count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words
    GROUP BY number
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split_documents LEFT JOIN hits USING (number)
