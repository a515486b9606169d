WITH days AS (
    SELECT cliente_id, fecha_venta::DATE AS fecha, count(*) AS n,
           sum(coalesce(cantidad::DECIMAL(20, 0) * precio_unitario, 0)) AS total_monto
    FROM raw_ventas
    WHERE cliente_id IS NOT NULL AND fecha_venta IS NOT NULL
    GROUP BY ALL
)
SELECT cliente_id, fecha, total_monto,
       sum(total_monto) OVER recent AS total_ult_90_dias,
       (sum(n) OVER recent)::BIGINT AS ventas_ult_90_dias,
       (fecha - lag(fecha) OVER (PARTITION BY cliente_id ORDER BY fecha))::INT
           AS days_since_previous
FROM days
WINDOW recent AS (PARTITION BY cliente_id ORDER BY fecha RANGE INTERVAL 90 DAYS PRECEDING)
