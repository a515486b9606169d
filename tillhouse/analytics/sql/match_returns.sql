WITH sales AS (
    SELECT *, nullif(lower(trim(producto, ' ')), '') AS product FROM raw_ventas
)
SELECT back.id, back.fecha_venta::DATE AS fecha,
       coalesce(back.cantidad::DECIMAL(20, 0) * back.precio_unitario, 0) AS monto,
       bought.id AS original_id, bought.fecha_venta::DATE AS original_fecha
FROM (FROM sales WHERE cantidad < 0) AS back
LEFT JOIN (FROM sales WHERE cantidad > 0) AS bought
    ON bought.cliente_id = back.cliente_id AND bought.product = back.product
    AND bought.fecha_venta <= back.fecha_venta
QUALIFY row_number() OVER (PARTITION BY back.id ORDER BY bought.fecha_venta DESC, bought.id DESC) = 1
