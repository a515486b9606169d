WITH source AS (
    SELECT fecha, id NOT IN (SELECT id FROM ventas_limpias) AS is_new,
           fecha >= (SELECT coalesce(max(fecha), DATE '1900-01-01') FROM ventas_limpias)
               AS is_recent
    FROM ventas_crudas
), second_watermark AS (
    SELECT coalesce(max(fecha), DATE '1900-01-01')
    FROM (SELECT fecha FROM ventas_limpias
          UNION ALL SELECT fecha FROM source WHERE is_new AND is_recent)
)
SELECT 1 AS run_no, 'overlap' AS rule,
       (SELECT coalesce(max(fecha), DATE '1900-01-01') FROM ventas_limpias) AS watermark,
       count(*) AS rows_read, count(*) FILTER (is_new) AS rows_written
FROM source WHERE is_recent
UNION ALL
SELECT 2, 'overlap', (FROM second_watermark), count(*), 0
FROM source WHERE fecha >= (FROM second_watermark)
UNION ALL
SELECT 3, 'missing', NULL, count(*), count(*) FILTER (is_new AND NOT is_recent) FROM source
UNION ALL
SELECT 4, 'full', NULL, count(*), count(*) FROM source
