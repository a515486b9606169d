SELECT (SELECT coalesce(max(id), 0) FROM raw_ventas) + row_number() OVER (
           ORDER BY recibido_en, fecha_venta NULLS FIRST, cliente_id NULLS FIRST,
                    producto NULLS FIRST, cantidad NULLS FIRST, precio_unitario NULLS FIRST
       ) AS id,
       cliente_id, fecha_venta, producto, cantidad, precio_unitario
FROM ventas_nuevas
