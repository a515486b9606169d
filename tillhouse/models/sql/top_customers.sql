WITH totals AS (
    SELECT cliente_id, nombre,
           sum(coalesce(cantidad::DECIMAL(20, 0) * precio_unitario, 0)) AS total
    FROM raw_ventas JOIN raw_clientes ON raw_clientes.id = cliente_id
    WHERE fecha_venta::DATE >= (SELECT max(fecha_venta)::DATE - 90 FROM raw_ventas)
    GROUP BY ALL
)
SELECT cliente_id,
       array_to_string(
           [upper(word[1]) || lower(word[2:])
            FOR word IN string_split(trim(coalesce(nombre, ''), ' '), ' ')], ' ') AS nombre,
       total AS total_ult_90_dias,
       dense_rank() OVER (ORDER BY total DESC) AS ranking_top
FROM totals
ORDER BY ranking_top, cliente_id
LIMIT 10
