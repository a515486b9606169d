WITH sales AS (
    SELECT fecha_venta::DATE AS fecha, recibido_en::DATE AS delivery,
           coalesce(cantidad::DECIMAL(20, 0) * precio_unitario, 0) AS monto
    FROM (FROM raw_ventas UNION ALL BY NAME FROM ventas_nuevas)
    WHERE fecha_venta IS NOT NULL
), overlap AS (
    SELECT coalesce(max(fecha_venta)::DATE, DATE '1900-01-01') - 1 AS first_day FROM raw_ventas
), all_dated AS (
    SELECT count(*) = count(fecha_venta)
    FROM (FROM raw_ventas UNION ALL BY NAME FROM ventas_nuevas)
)
SELECT 1 AS run_no, true AS committed, count(DISTINCT fecha) AS target_rows,
       count(*) AS sales_counted, coalesce(sum(monto), 0) AS total_monto, max(fecha) AS watermark
FROM sales WHERE delivery IS NULL
UNION ALL
SELECT 2, (FROM all_dated), count(DISTINCT fecha), count(*), coalesce(sum(monto), 0), max(fecha)
FROM sales WHERE delivery IS NULL OR (FROM all_dated)
UNION ALL
SELECT 3, true, count(DISTINCT fecha), count(*), coalesce(sum(monto), 0), max(fecha)
FROM sales WHERE delivery IS NULL OR (FROM all_dated) OR fecha >= (FROM overlap)
