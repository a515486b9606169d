SELECT id, min(id) OVER same AS original_id, count(*) OVER same AS copies,
       coalesce(cantidad::DECIMAL(20, 0) * precio_unitario, 0)::DECIMAL(38, 2) AS monto
FROM raw_ventas
WHERE cliente_id IS NOT NULL AND fecha_venta IS NOT NULL
WINDOW same AS (
    PARTITION BY cliente_id, fecha_venta, lower(trim(producto, ' ')), cantidad, precio_unitario
)
QUALIFY id > original_id
