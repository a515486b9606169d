WITH lines AS (
    SELECT archivo, string_split(linea, ';') AS fields, coalesce(len(fields) = 6, false) AS whole
    FROM ventas_texto
), cells AS (
    SELECT archivo, whole, unnest(if(whole, fields, NULL)) AS text,
           unnest(['id', 'cliente_id', 'fecha_venta', 'producto', 'cantidad', 'precio_unitario'])
               AS column_name
    FROM lines
), judged AS (
    SELECT *, CASE
        WHEN text = '' THEN column_name <> 'id'
        WHEN column_name = 'fecha_venta' THEN coalesce(text NOT LIKE '0000%' AND text IN (
            strftime(try_strptime(text, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S'),
            strftime(try_strptime(text, '%Y%m%d'), '%Y%m%d')) AND text SIMILAR TO '[0-9].*', false)
        WHEN column_name = 'producto' THEN length(text) <= 100
        WHEN column_name = 'cantidad' THEN text SIMILAR TO '-?[0-9]{1,9}'
        WHEN column_name = 'precio_unitario' THEN text SIMILAR TO '-?[0-9]{1,10}(\.[0-9]{1,2})?'
        ELSE text SIMILAR TO '[0-9]{1,18}' END AS allowed
    FROM cells
)
SELECT archivo, column_name,
       count(*) FILTER (whole) AS checked, count(*) FILTER (NOT whole) AS skipped,
       count(*) FILTER (text = '') AS empty_values,
       count(*) FILTER (whole AND NOT allowed) AS violations
FROM judged
GROUP BY ALL
