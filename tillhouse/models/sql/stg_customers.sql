SELECT id,
       array_to_string(
           [upper(word[1]) || lower(word[2:])
            FOR word IN string_split(trim(coalesce(nombre, ''), ' '), ' ')], ' ') AS nombre,
       fechaalta::DATE AS fecha_alta,
       lower(trim(canalorigen, ' ')) AS canal
FROM raw_clientes
