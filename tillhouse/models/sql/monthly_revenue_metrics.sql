WITH months AS (
    SELECT cliente_id,
           date_trunc('month', fecha_venta)::DATE AS mes,
           sum(coalesce(cantidad::DECIMAL(20, 0) * precio_unitario, 0)) AS total,
           count(*) AS n
    FROM raw_ventas
    GROUP BY ALL
)
SELECT cliente_id, mes, total AS total_ingresos, n AS cantidad_ventas,
       (sign(total) * (((abs(total) * 200)::HUGEINT + n) // (2 * n)) * 0.01)::DECIMAL(14, 2)
           AS ticket_promedio,
       sum(total) OVER (PARTITION BY cliente_id ORDER BY mes NULLS FIRST) AS acumulado_cliente
FROM months
