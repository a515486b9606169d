WITH messages AS (
    SELECT id, envio_id,
           array_to_string(
               [upper(word[1]) || lower(word[2:])
                FOR word IN string_split(trim(coalesce(nombre, ''), ' '), ' ')], ' ') AS nombre,
           fechaalta::DATE AS fecha_alta,
           lower(trim(canalorigen, ' ')) AS canal
    FROM (FROM raw_clientes UNION ALL BY NAME FROM lote_clientes)
    WHERE id IS NOT NULL
), starts AS (
    FROM messages
    QUALIFY (nombre, fecha_alta, canal) IS DISTINCT FROM
        lag((nombre, fecha_alta, canal)) OVER (PARTITION BY id ORDER BY envio_id NULLS FIRST)
)
SELECT id, (row_number() OVER history)::INT AS version_no, nombre, fecha_alta, canal,
       envio_id AS valid_from, lead(envio_id) OVER history AS valid_to
FROM starts
WINDOW history AS (PARTITION BY id ORDER BY envio_id NULLS FIRST)
