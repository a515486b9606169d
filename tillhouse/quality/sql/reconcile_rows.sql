SELECT coalesce(s.id, t.id) AS id,
       CASE WHEN s.id IS NULL THEN 'deleted'
            WHEN t.id IS NOT NULL THEN 'changed'
            WHEN s.fecha > (SELECT coalesce(max(fecha), DATE '1900-01-01') FROM ventas_limpias)
                THEN 'pending'
            ELSE 'missed' END AS status,
       nullif(concat_ws(',', if(s.cliente_id <> t.cliente_id, 'cliente_id', NULL),
                             if(s.producto_id <> t.producto_id, 'producto_id', NULL),
                             if(s.fecha <> t.fecha, 'fecha', NULL),
                             if(s.monto <> t.monto, 'monto', NULL)), '') AS changed_columns,
       s.fecha AS source_fecha, t.fecha AS target_fecha,
       s.monto AS source_monto, t.monto AS target_monto
FROM ventas_crudas AS s FULL JOIN ventas_limpias AS t ON s.id = t.id
WHERE s IS DISTINCT FROM t
