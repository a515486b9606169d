WITH customers AS (
    SELECT id, nombre FROM raw_clientes
    UNION ALL
    SELECT id, nombre
    FROM lote_clientes ANTI JOIN raw_clientes USING (id)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY envio_id) = 1
), sales AS (
    SELECT * FROM raw_ventas
    UNION ALL
    SELECT * EXCLUDE (envio_id)
    FROM lote_ventas ANTI JOIN raw_ventas USING (id)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY envio_id) = 1
), totals AS (
    SELECT cliente_id, nombre,
           sum(coalesce(cantidad::DECIMAL(20, 0) * precio_unitario, 0)) AS total
    FROM sales JOIN customers ON customers.id = cliente_id
    WHERE fecha_venta::DATE >= (SELECT max(fecha_venta)::DATE - 90 FROM sales)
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
