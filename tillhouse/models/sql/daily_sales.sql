SELECT fecha_venta::DATE AS fecha,
       sum(coalesce(cantidad::DECIMAL(20, 0) * precio_unitario, 0))::DECIMAL(18, 2) AS total_monto,
       count(*) AS cantidad_ventas
FROM raw_ventas
GROUP BY ALL
