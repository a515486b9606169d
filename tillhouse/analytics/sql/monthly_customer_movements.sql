WITH active AS (
    SELECT cliente_id, date_trunc('month', fecha_venta)::DATE AS mes,
           sum(coalesce(cantidad::DECIMAL(20, 0) * precio_unitario, 0)) AS total
    FROM raw_ventas
    WHERE cliente_id IS NOT NULL AND fecha_venta IS NOT NULL
    GROUP BY ALL
), month_before AS (
    SELECT cliente_id, (mes + INTERVAL 1 MONTH)::DATE AS mes, total AS previous FROM active
), moves AS (
    SELECT mes, total, previous,
           CASE WHEN total IS NULL THEN 'lapsed'
                WHEN previous IS NOT NULL THEN 'retained'
                WHEN mes = min(mes) OVER (PARTITION BY cliente_id) THEN 'new'
                ELSE 'returned' END AS movement
    FROM active FULL JOIN month_before USING (cliente_id, mes)
)
SELECT mes, movement, count(*) AS customers, coalesce(sum(total), 0) AS total_ingresos,
       coalesce(sum(previous), 0) AS previous_ingresos
FROM moves
WHERE mes <= (SELECT max(mes) FROM active)
GROUP BY ALL
