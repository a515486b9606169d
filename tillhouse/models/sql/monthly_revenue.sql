SELECT cliente_id,
       date_trunc('month', fecha_venta)::DATE AS mes,
       sum(coalesce(cantidad::DECIMAL(20, 0) * precio_unitario, 0)) AS total_ingresos
FROM raw_ventas
GROUP BY ALL
