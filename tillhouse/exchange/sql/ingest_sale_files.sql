WITH lines AS (
    SELECT unnest(regexp_split_to_array(linea, '\r\n|\r|\n')) AS line FROM ventas_texto
), shaped AS (
    SELECT string_split(line, ';') AS f
    FROM lines
    WHERE regexp_full_match(line, concat_ws(';',
        '\d{1,18}', '\d{0,18}', '(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d|\d{8})?', '[^;]{0,100}',
        '(-?\d{1,9})?', '(-?\d{1,10}(\.\d\d?)?)?'))
), typed AS (
    SELECT DISTINCT try_cast(f[1] AS BIGINT) AS id, try_cast(f[2] AS BIGINT) AS cliente_id,
           try_strptime(f[3], ['%Y-%m-%d %H:%M:%S', '%Y%m%d']) AS fecha_venta,
           nullif(f[4], '') AS producto, try_cast(f[5] AS INT) AS cantidad,
           try_cast(f[6] AS DECIMAL(12, 2)) AS precio_unitario
    FROM shaped
    WHERE f[3] = '' OR year(fecha_venta) >= 1
)
FROM typed
QUALIFY count(*) OVER (PARTITION BY id) = 1
