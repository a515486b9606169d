WITH month_ends AS (
    SELECT max(fecha_venta)::DATE AS ref_date
    FROM raw_ventas
    GROUP BY date_trunc('month', fecha_venta)
), totals AS (
    SELECT ref_date, cliente_id, nombre,
           sum(coalesce(cantidad::DECIMAL(20, 0) * precio_unitario, 0)) AS total
    FROM raw_ventas
    JOIN raw_clientes ON raw_clientes.id = cliente_id
    JOIN month_ends ON fecha_venta::DATE BETWEEN ref_date - 90 AND ref_date
    GROUP BY ALL
)
SELECT ref_date, cliente_id,
       array_to_string(
           [upper(word[1]) || lower(word[2:])
            FOR word IN string_split(trim(coalesce(nombre, ''), ' '), ' ')], ' ') AS nombre,
       total AS total_ult_90_dias,
       dense_rank() OVER (PARTITION BY ref_date ORDER BY total DESC) AS ranking_top
FROM totals
QUALIFY row_number() OVER (PARTITION BY ref_date ORDER BY total DESC, cliente_id) <= 10
