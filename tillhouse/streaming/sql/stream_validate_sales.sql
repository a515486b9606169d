SELECT recibido_en::DATE AS delivery,
       CASE WHEN fecha_venta IS NULL THEN 'no_date'
            WHEN cliente_id IS NULL THEN 'no_customer'
            WHEN raw_clientes.id IS NULL THEN 'unknown_customer'
            ELSE 'staged' END AS outcome,
       count(*) AS cantidad_ventas,
       sum(coalesce(cantidad::DECIMAL(20, 0) * precio_unitario, 0)) AS total_monto
FROM ventas_nuevas LEFT JOIN raw_clientes ON raw_clientes.id = cliente_id
GROUP BY ALL
