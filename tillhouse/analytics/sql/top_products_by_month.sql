WITH totals AS (
    SELECT date_trunc('month', fecha_venta)::DATE AS mes, lower(trim(producto, ' ')) AS producto,
           sum(coalesce(cantidad::DECIMAL(20, 0) * precio_unitario, 0)) AS total_ingresos,
           coalesce(sum(cantidad), 0)::BIGINT AS units, count(*) AS cantidad_ventas
    FROM raw_ventas
    WHERE fecha_venta IS NOT NULL AND trim(producto, ' ') <> ''
    GROUP BY ALL
)
SELECT *, dense_rank() OVER (PARTITION BY mes ORDER BY total_ingresos DESC) AS ranking_top
FROM totals
QUALIFY row_number() OVER (PARTITION BY mes ORDER BY total_ingresos DESC, producto) <= 10
