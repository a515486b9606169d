WITH corrections AS (
    SELECT * EXCLUDE (envio_id)
    FROM lote_ventas
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY envio_id DESC) = 1
), touched AS (
    SELECT fecha_venta::DATE FROM corrections
    UNION
    SELECT fecha_venta::DATE FROM raw_ventas SEMI JOIN corrections USING (id)
), sales AS (
    FROM corrections UNION ALL FROM raw_ventas ANTI JOIN corrections USING (id)
), days AS (
    SELECT fecha_venta::DATE AS fecha,
           sum(coalesce(cantidad::DECIMAL(20, 0) * precio_unitario, 0))::DECIMAL(18, 2)
               AS total_monto,
           count(*) AS cantidad_ventas
    FROM sales
    WHERE fecha_venta IS NOT NULL
    GROUP BY ALL
)
SELECT *, if(fecha IN (FROM touched), TIMESTAMP '2025-09-19 01:00:00',
             TIMESTAMP '2025-09-14 18:00:00') AS last_loaded_at
FROM days
