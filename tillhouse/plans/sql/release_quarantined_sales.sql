SELECT cliente_id, count(*) AS cantidad_ventas,
       sum(coalesce(cantidad * precio_unitario, 0)) AS total_monto,
       min(recibido_en) AS held_since
FROM ventas_nuevas
SEMI JOIN lote_clientes ON cliente_id = lote_clientes.id
ANTI JOIN raw_clientes ON cliente_id = raw_clientes.id
WHERE fecha_venta IS NOT NULL
GROUP BY cliente_id
