WITH totals AS (
    SELECT cliente_id, sum(coalesce(cantidad::DECIMAL(20, 0) * precio_unitario, 0)) AS total
    FROM raw_ventas
    WHERE cliente_id IN (SELECT id FROM raw_clientes)
    GROUP BY cliente_id
)
SELECT cliente_id, total AS total_ingresos, row_number() OVER largest_first AS place,
       sum(total) OVER largest_first AS running_ingresos,
       running_ingresos::DOUBLE / nullif(sum(total) OVER (), 0)::DOUBLE AS running_share
FROM totals
WINDOW largest_first AS (ORDER BY total DESC, cliente_id)
