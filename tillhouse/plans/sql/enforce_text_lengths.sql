WITH lines AS (
    SELECT try_cast(split_part(linea, ';', 1) AS BIGINT) AS id, linea
    FROM ventas_texto
    WHERE regexp_full_match(linea, '\d{1,18}(;[^;]*){5}')
), offered_customers AS (
    SELECT coalesce(length(nombre) > 100 OR length(canalorigen) > 50, false) AS long
    FROM lote_clientes ANTI JOIN raw_clientes USING (id)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY envio_id) = 1
), offered_sales AS (
    SELECT id, coalesce(length(producto) > 100, false) AS long
    FROM lote_ventas ANTI JOIN raw_ventas USING (id)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY envio_id) = 1
), merged_sales AS (
    SELECT id FROM raw_ventas UNION ALL SELECT id FROM offered_sales WHERE NOT long
), offered_lines AS (
    SELECT length(split_part(min(linea), ';', 4)) > 100 AS long
    FROM lines ANTI JOIN merged_sales USING (id)
    GROUP BY id
), feeds (feed, rows_before, offered, too_long) AS (
    SELECT 'lote_clientes', (SELECT count(*) FROM raw_clientes), count(*), count(*) FILTER (long)
    FROM offered_customers
    UNION ALL
    SELECT 'lote_ventas', (SELECT count(*) FROM raw_ventas), count(*), count(*) FILTER (long)
    FROM offered_sales
    UNION ALL
    SELECT 'ventas_texto', (SELECT count(*) FROM merged_sales), count(*), count(*) FILTER (long)
    FROM offered_lines
)
SELECT feed, 1 AS attempt, offered, too_long, too_long = 0 AS committed,
       rows_before + if(too_long = 0, offered, 0) AS target_rows
FROM feeds
UNION ALL
SELECT feed, 2, offered - too_long, 0, true, rows_before + offered - too_long
FROM feeds WHERE too_long > 0
