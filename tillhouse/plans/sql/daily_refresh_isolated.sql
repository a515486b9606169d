SELECT fecha_venta::DATE AS fecha,
       sum(coalesce(cantidad::DECIMAL(20, 0) * precio_unitario, 0))::DECIMAL(18, 2) AS total_monto,
       count(*) AS cantidad_ventas,
       max(fecha) OVER () AS watermark
FROM (FROM raw_ventas UNION ALL BY NAME FROM ventas_nuevas)
WHERE fecha_venta IS NOT NULL
GROUP BY fecha
