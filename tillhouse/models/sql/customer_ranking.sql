SELECT cliente_id,
       sum(coalesce(cantidad::DECIMAL(20, 0) * precio_unitario, 0)) AS total_ult_90_dias,
       dense_rank() OVER (ORDER BY total_ult_90_dias DESC) AS ranking_top
FROM raw_ventas
WHERE cliente_id IN (SELECT id FROM raw_clientes)
  AND fecha_venta::DATE >= (SELECT max(fecha_venta)::DATE - 90 FROM raw_ventas)
GROUP BY cliente_id
