WITH sizes (table_name, row_count) AS (
    SELECT 'raw_clientes', count(*) FROM raw_clientes
    UNION ALL SELECT 'raw_ventas', count(*) FROM raw_ventas
    UNION ALL SELECT 'ventas_limpias', count(*) FROM ventas_limpias
    UNION ALL SELECT unnest(['ventas_crudas', 'etl_control', 'totales_diarios']), 0
)
SELECT 1 AS run_no, table_name, table_name <> 'ventas_limpias' AS created, row_count FROM sizes
UNION ALL
SELECT 2, table_name, false, row_count FROM sizes
