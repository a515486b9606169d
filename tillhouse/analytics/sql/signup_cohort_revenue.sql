WITH members AS (
    SELECT id AS cliente_id, date_trunc('month', fechaalta)::DATE AS cohort,
           count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM raw_clientes
    WHERE fechaalta IS NOT NULL
), cells AS (
    SELECT cohort, date_diff('month', cohort, fecha_venta::DATE)::INT AS month_offset, cohort_size,
           count(DISTINCT cliente_id) AS buyers,
           sum(coalesce(cantidad::DECIMAL(20, 0) * precio_unitario, 0)) AS total_ingresos
    FROM raw_ventas JOIN members USING (cliente_id)
    WHERE fecha_venta IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(total_ingresos) OVER (PARTITION BY cohort ORDER BY month_offset) AS running_ingresos
FROM cells
