SELECT cliente_id, count(*) AS cantidad_ventas,
       sum(coalesce(cantidad::DECIMAL(20, 0) * precio_unitario, 0)) AS total_monto,
       min(fecha_venta)::DATE AS first_date, max(fecha_venta)::DATE AS last_date
FROM raw_ventas ANTI JOIN raw_clientes ON raw_clientes.id = cliente_id
GROUP BY cliente_id
