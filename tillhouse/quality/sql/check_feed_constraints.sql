WITH feeds (feed, checked, names, nulls, overlong, overflowing) AS (
    SELECT 'lote_clientes', count(*), ['id', 'nombre', 'fechaalta', 'canalorigen'],
           [count(*) - count(id), 0, 0, 0],
           [0, count(*) FILTER (length(nombre) > 100), 0,
            count(*) FILTER (length(canalorigen) > 50)],
           [count(id) - count(try_cast(id AS BIGINT)), 0,
            count(fechaalta) - count(try_cast(fechaalta AS TIMESTAMP)), 0]
    FROM lote_clientes
    UNION ALL
    SELECT 'lote_ventas', count(*),
           ['id', 'cliente_id', 'fecha_venta', 'producto', 'cantidad', 'precio_unitario'],
           [count(*) - count(id), 0, 0, 0, 0, 0],
           [0, 0, 0, count(*) FILTER (length(producto) > 100), 0, 0],
           [count(id) - count(try_cast(id AS BIGINT)),
            count(cliente_id) - count(try_cast(cliente_id AS BIGINT)),
            count(fecha_venta) - count(try_cast(fecha_venta AS TIMESTAMP)), 0,
            count(cantidad) - count(try_cast(cantidad AS INT)),
            count(precio_unitario) - count(try_cast(precio_unitario AS DECIMAL(12, 2)))]
    FROM lote_ventas
    UNION ALL
    SELECT 'ventas_envios', count(*), ['id', 'cliente_id', 'producto_id', 'fecha', 'monto'],
           [count(*) - count(id), count(*) - count(cliente_id), count(*) - count(producto_id),
            count(*) - count(fecha), count(*) - count(monto)],
           [0, 0, 0, 0, 0],
           [count(id) - count(try_cast(id AS BIGINT)),
            count(cliente_id) - count(try_cast(cliente_id AS BIGINT)),
            count(producto_id) - count(try_cast(producto_id AS BIGINT)),
            count(fecha) - count(try_cast(fecha AS DATE)),
            count(monto) - count(try_cast(monto AS DECIMAL(12, 2)))]
    FROM ventas_envios
)
SELECT feed, unnest(names) AS column_name, checked, unnest(nulls) AS missing,
       unnest(overlong) AS too_long, unnest(overflowing) AS out_of_range
FROM feeds
