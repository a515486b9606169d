WITH split AS MATERIALIZED (
    SELECT
        row_number() OVER () AS number,
        doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT number, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS size
    FROM words
    WINDOW ahead AS (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (
    SELECT *, coalesce(size = 13 AND doc_id > min(doc_id) OVER (PARTITION BY phrase), false) AS again
    FROM windows
),
marked AS (
    SELECT *, bool_or(again) OVER (PARTITION BY number ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM judged
),
cleaned AS (
    SELECT
        number,
        count(*) FILTER (removed) AS n_removed,
        string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
    FROM marked
    GROUP BY number
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_removed, 0) AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256
FROM split LEFT JOIN cleaned USING (number)
