WITH watermarks (proceso, origin, stored) AS (
    SELECT 'ventas_limpias', 'target', max(fecha) FROM ventas_limpias
    UNION ALL
    SELECT proceso, 'control', last_loaded_date
    FROM (VALUES ('ventas_limpias'), ('totales_diarios')) AS loads (proceso)
    LEFT JOIN etl_control USING (proceso)
), sources (feeds, fecha) AS (
    SELECT 'ventas_limpias', fecha FROM ventas_crudas
    UNION ALL SELECT 'totales_diarios', fecha_venta::DATE FROM raw_ventas
)
SELECT proceso, origin, watermark,
       count(fecha) AS pending_rows, count(DISTINCT fecha) AS pending_days
FROM (SELECT *, coalesce(stored, DATE '1900-01-01') AS watermark FROM watermarks)
LEFT JOIN sources ON feeds = proceso AND fecha > watermark
GROUP BY ALL
