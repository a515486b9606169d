WITH months AS (
    SELECT cliente_id, date_trunc('month', fecha_venta)::DATE AS mes,
           sum(coalesce(cantidad::DECIMAL(20, 0) * precio_unitario, 0)) AS total
    FROM raw_ventas
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY cliente_id NULLS FIRST, mes NULLS FIRST) AS line_no,
       concat(cliente_id, ';', mes, ';', total) AS line
FROM months
