WITH names AS (
    SELECT id, string_split(trim(coalesce(nombre, ''), ' '), ' ') AS words FROM raw_clientes
), positioned AS (
    SELECT id, generate_subscripts(words, 1) AS ordinal, unnest(words) AS word FROM names
)
SELECT id, ordinal, word, length(word)::INT AS word_length,
       upper(word[1]) || lower(word[2:]) AS titled
FROM positioned
