SELECT fecha_venta::DATE AS fecha,
       sum(coalesce(cantidad::DECIMAL(20, 0) * precio_unitario, 0))::DECIMAL(18, 2) AS total_monto,
       count(*) AS cantidad_ventas,
       TIMESTAMP '2025-09-14 18:00:00' AS last_loaded_at,
       (SELECT max(fecha_venta)::DATE FROM raw_ventas) AS watermark
FROM raw_ventas
WHERE fecha_venta IS NOT NULL
GROUP BY fecha
