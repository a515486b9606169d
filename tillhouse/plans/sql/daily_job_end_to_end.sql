WITH sales AS (
    SELECT fecha_venta::DATE AS fecha, recibido_en::DATE AS delivery,
           coalesce(cantidad::DECIMAL(20, 0) * precio_unitario, 0) AS monto
    FROM (FROM raw_ventas UNION ALL BY NAME FROM ventas_nuevas)
    WHERE fecha_venta IS NOT NULL
), overlap AS (
    SELECT coalesce(max(fecha_venta)::DATE, DATE '1900-01-01') - 1 AS first_day FROM raw_ventas
)
SELECT fecha, sum(monto)::DECIMAL(18, 2) AS total_monto, count(*) AS cantidad_ventas,
       max(fecha) OVER () AS watermark,
       count(*) FILTER (fecha = DATE '2025-09-18') OVER () AS existe_hoy
FROM sales
WHERE delivery IS NULL OR fecha >= (FROM overlap)
GROUP BY fecha
ORDER BY fecha DESC
LIMIT 20
