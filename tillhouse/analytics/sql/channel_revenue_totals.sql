WITH sales AS (
    SELECT lower(trim(canalorigen, ' ')) AS canal, date_trunc('month', fecha_venta)::DATE AS mes,
           cliente_id, coalesce(cantidad::DECIMAL(20, 0) * precio_unitario, 0) AS monto
    FROM raw_ventas LEFT JOIN raw_clientes ON raw_clientes.id = cliente_id
), cells AS (
    SELECT ['canal_mes', 'canal', 'mes', 'total'][grouping(canal, mes) + 1] AS level, canal, mes,
           sum(monto) AS total, count(*) AS n, count(DISTINCT cliente_id) AS buyers
    FROM sales
    GROUP BY CUBE (canal, mes)
)
SELECT level, canal, mes, total AS total_ingresos, n AS cantidad_ventas,
       (sign(total) * (((abs(total) * 200)::HUGEINT + n) // (2 * n)) * 0.01)::DECIMAL(14, 2)
           AS ticket_promedio,
       buyers
FROM cells
WHERE n > 0
