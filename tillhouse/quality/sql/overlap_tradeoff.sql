WITH sales AS (
    SELECT fecha_venta::DATE AS fecha, coalesce(recibido_en::DATE, DATE '-infinity') AS delivery,
           count(*) AS ventas, sum(coalesce(cantidad::DECIMAL(20, 0) * precio_unitario, 0)) AS monto
    FROM (FROM raw_ventas UNION ALL BY NAME FROM ventas_nuevas)
    WHERE fecha_venta IS NOT NULL
    GROUP BY fecha, delivery
), refreshes AS (
    SELECT refresh, unnest(range(91))::INTEGER AS overlap_days,
           (SELECT coalesce(max(fecha), DATE '1900-01-01') FROM sales WHERE delivery < refresh)
               AS watermark
    FROM (SELECT DISTINCT delivery AS refresh FROM sales WHERE isfinite(delivery))
), seen AS (
    SELECT *, fecha >= watermark - overlap_days AS is_read
    FROM refreshes JOIN sales ON delivery <= refresh
)
SELECT overlap_days,
       coalesce(sum(ventas) FILTER (is_read), 0)::BIGINT AS rows_read,
       coalesce(sum(ventas) FILTER (NOT is_read AND delivery = refresh), 0)::BIGINT
           AS missed_ventas,
       coalesce(sum(monto) FILTER (NOT is_read AND delivery = refresh), 0) AS missed_monto
FROM seen
GROUP BY overlap_days
