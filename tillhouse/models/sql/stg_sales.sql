SELECT id AS venta_id,
       cliente_id,
       fecha_venta::DATE AS fecha,
       lower(trim(producto, ' ')) AS producto,
       nullif(cantidad, 0) AS cantidad,
       precio_unitario,
       coalesce(cantidad::DECIMAL(20, 0) * precio_unitario, 0)::DECIMAL(14, 2) AS monto
FROM raw_ventas
