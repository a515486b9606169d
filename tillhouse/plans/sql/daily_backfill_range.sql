WITH sales AS (
    SELECT fecha_venta::DATE AS fecha, recibido_en::DATE AS delivery,
           coalesce(cantidad::DECIMAL(20, 0) * precio_unitario, 0) AS monto
    FROM (FROM raw_ventas UNION ALL BY NAME FROM ventas_nuevas)
    WHERE fecha_venta IS NOT NULL
), ranged AS (
    SELECT *, fecha BETWEEN DATE '2025-08-01' AND DATE '2025-09-10' AS backfilled FROM sales
)
SELECT fecha, sum(monto)::DECIMAL(18, 2) AS total_monto, count(*) AS cantidad_ventas,
       if(backfilled, TIMESTAMP '2025-09-19 01:00:00', TIMESTAMP '2025-09-14 18:00:00')
           AS last_loaded_at
FROM ranged
WHERE delivery IS NULL OR backfilled
GROUP BY fecha, backfilled
