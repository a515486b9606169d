WITH sales AS (
    SELECT recibido_en::DATE AS delivery, fecha_venta::DATE AS fecha,
           coalesce(cantidad::DECIMAL(20, 0) * precio_unitario, 0) AS monto
    FROM ventas_nuevas
    WHERE fecha_venta IS NOT NULL
)
SELECT fecha, sum(monto)::DECIMAL(18, 2) AS total_monto, count(*) AS cantidad_ventas
FROM sales
WHERE fecha >= coalesce(
    (SELECT max(fecha) - 1 FROM sales AS earlier WHERE earlier.delivery < sales.delivery), fecha)
GROUP BY fecha
