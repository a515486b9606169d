WITH sales AS (
    SELECT fecha_venta::DATE AS fecha, recibido_en::DATE AS delivery,
           coalesce(cantidad::DECIMAL(20, 0) * precio_unitario, 0) AS monto
    FROM (FROM raw_ventas UNION ALL BY NAME FROM ventas_nuevas)
    WHERE fecha_venta IS NOT NULL
), overlap AS (
    SELECT coalesce(max(fecha_venta)::DATE, DATE '1900-01-01') - 1 AS first_day FROM raw_ventas
)
SELECT 1 AS call_no, 'incremental' AS mode_run, count(DISTINCT fecha) AS target_rows,
       count(*) AS sales_counted, NULL::DATE AS watermark
FROM sales WHERE delivery IS NULL AND fecha >= DATE '1899-12-31'
UNION ALL
SELECT 2, 'full', count(DISTINCT fecha), count(*), max(fecha)
FROM sales WHERE delivery IS NULL
UNION ALL
SELECT 3, 'incremental', count(DISTINCT fecha), count(*), max(fecha)
FROM sales WHERE delivery IS NULL OR fecha >= (FROM overlap)
UNION ALL
SELECT 4, 'full', count(DISTINCT fecha), count(*), max(fecha)
FROM sales
