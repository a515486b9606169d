SELECT fecha_venta::DATE AS fecha,
       sum(coalesce(cantidad::DECIMAL(20, 0) * precio_unitario, 0))::DECIMAL(18, 2) AS total_monto,
       count(*) AS cantidad_ventas,
       if(count(recibido_en) > 0, TIMESTAMP '2025-09-19 01:00:00', TIMESTAMP '2025-09-14 18:00:00')
           AS last_loaded_at
FROM (FROM raw_ventas UNION ALL BY NAME FROM ventas_nuevas)
WHERE fecha_venta IS NOT NULL
GROUP BY fecha
