SELECT (recibido_en::DATE - fecha_venta::DATE)::INT AS days_late,
       count(*) AS cantidad_ventas,
       sum(coalesce(cantidad::DECIMAL(20, 0) * precio_unitario, 0)) AS total_monto,
       sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS share_within
FROM ventas_nuevas
WHERE fecha_venta IS NOT NULL
GROUP BY days_late
