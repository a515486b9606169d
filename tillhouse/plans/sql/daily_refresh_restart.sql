WITH sales AS (
    SELECT fecha_venta::DATE AS fecha, recibido_en::DATE AS delivery,
           coalesce(cantidad::DECIMAL(20, 0) * precio_unitario, 0) AS monto
    FROM (FROM raw_ventas UNION ALL BY NAME FROM ventas_nuevas)
    WHERE fecha_venta IS NOT NULL
), refreshes AS (
    -- Each refresh starts a day before the latest day that the ones before it have stored.
    SELECT delivery,
           (SELECT coalesce(max(fecha), DATE '1900-01-01') - 1
            FROM sales AS earlier
            WHERE earlier.delivery IS NULL
               OR earlier.delivery < arrived.delivery AND earlier.fecha >= (
                   SELECT coalesce(max(fecha_venta)::DATE, DATE '1900-01-01') - 1 FROM raw_ventas)
           ) AS first_day
    FROM (SELECT DISTINCT recibido_en::DATE AS delivery FROM ventas_nuevas) AS arrived
)
SELECT fecha, sum(monto)::DECIMAL(18, 2) AS total_monto, count(*) AS cantidad_ventas
FROM sales
WHERE delivery IS NULL
   OR EXISTS (FROM refreshes WHERE refreshes.delivery >= sales.delivery AND first_day <= fecha)
GROUP BY fecha
