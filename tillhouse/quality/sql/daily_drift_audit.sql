WITH sales AS (
    SELECT fecha_venta::DATE AS fecha, recibido_en::DATE AS delivery,
           coalesce(cantidad::DECIMAL(20, 0) * precio_unitario, 0) AS monto
    FROM (FROM raw_ventas UNION ALL BY NAME FROM ventas_nuevas)
    WHERE fecha_venta IS NOT NULL
), overlap AS (
    SELECT coalesce(max(fecha_venta)::DATE, DATE '1900-01-01') - 1 AS first_day FROM raw_ventas
), stored AS (
    SELECT fecha, sum(monto)::DECIMAL(18, 2) AS stored_monto, count(*) AS stored_ventas
    FROM sales
    WHERE delivery IS NULL OR fecha >= (FROM overlap)
    GROUP BY fecha
), truth AS (
    SELECT fecha, sum(monto)::DECIMAL(18, 2) AS true_monto, count(*) AS true_ventas
    FROM sales
    GROUP BY fecha
)
SELECT fecha, stored_monto, true_monto, stored_ventas, true_ventas,
       true_ventas - coalesce(stored_ventas, 0) AS missed_ventas
FROM truth LEFT JOIN stored USING (fecha)
WHERE stored_monto IS DISTINCT FROM true_monto OR stored_ventas <> true_ventas
