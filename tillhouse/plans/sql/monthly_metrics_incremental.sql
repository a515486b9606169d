WITH sales AS (
    SELECT *, coalesce(cantidad::DECIMAL(20, 0) * precio_unitario, 0) AS monto,
           recibido_en IS NOT NULL AS arrived
    FROM (FROM raw_ventas UNION ALL BY NAME FROM ventas_nuevas)
), months AS (
    SELECT cliente_id, date_trunc('month', fecha_venta)::DATE AS mes,
           sum(monto) AS total, count(*) AS n,
           sum(if(arrived, monto, 0)) AS added_total, count(*) FILTER (arrived) AS added
    FROM sales
    GROUP BY ALL
)
SELECT cliente_id, mes, total AS total_ingresos, n AS cantidad_ventas,
       (sign(total) * (((abs(total) * 200)::HUGEINT + n) // (2 * n)) * 0.01)::DECIMAL(14, 2)
           AS ticket_promedio,
       sum(total) OVER history AS acumulado_cliente,
       CASE WHEN added = n THEN 'inserted'
            WHEN added > 0 OR sum(added_total) OVER history <> 0 THEN 'updated'
            ELSE 'kept' END AS change
FROM months
WINDOW history AS (PARTITION BY cliente_id ORDER BY mes NULLS FIRST)
