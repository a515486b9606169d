SELECT envio_id, o.id, s.id IS NOT NULL AS matched,
       CASE WHEN o.id IS NULL THEN 'rejected'
            WHEN envio_id < max(envio_id) OVER (PARTITION BY o.id) THEN 'superseded'
            WHEN s.id IS NULL THEN 'insert'
            WHEN (o.cliente_id, o.fecha_venta, o.producto, o.cantidad, o.precio_unitario)
                 IS NOT DISTINCT FROM
                 (s.cliente_id, s.fecha_venta, s.producto, s.cantidad, s.precio_unitario)
                THEN 'unchanged'
            ELSE 'update' END AS action
FROM (SELECT DISTINCT * FROM lote_ventas) AS o LEFT JOIN raw_ventas AS s ON s.id = o.id
