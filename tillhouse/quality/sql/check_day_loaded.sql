WITH dates (table_name, fecha) AS (
    SELECT unnest(['raw_ventas', 'ventas_nuevas', 'ventas_crudas', 'ventas_limpias']), NULL::DATE
    UNION ALL SELECT 'raw_ventas', fecha_venta::DATE FROM raw_ventas
    UNION ALL SELECT 'ventas_nuevas', fecha_venta::DATE FROM ventas_nuevas
    UNION ALL SELECT 'ventas_crudas', fecha FROM ventas_crudas
    UNION ALL SELECT 'ventas_limpias', fecha FROM ventas_limpias
)
SELECT table_name,
       count(*) FILTER (fecha = DATE '2025-09-18') AS rows_today,
       least(rows_today, 1) AS existe_hoy,
       count(*) FILTER (fecha > DATE '2025-09-18') AS future_rows,
       max(fecha) FILTER (fecha <= DATE '2025-09-18') AS last_date,
       (DATE '2025-09-18' - last_date)::INT AS days_behind
FROM dates
GROUP BY table_name
