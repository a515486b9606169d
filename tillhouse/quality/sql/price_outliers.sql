WITH priced AS (
    SELECT id, lower(trim(producto, ' ')) AS producto, precio_unitario
    FROM raw_ventas
    WHERE precio_unitario > 0 AND trim(producto, ' ') <> ''
), medians AS (
    SELECT producto, list(precio_unitario ORDER BY precio_unitario)[(count(*) + 1) // 2]
               AS median_price
    FROM priced
    GROUP BY producto
)
SELECT id, producto, precio_unitario, median_price,
       if(precio_unitario > median_price, 'high', 'low') AS direction
FROM priced JOIN medians USING (producto)
WHERE precio_unitario >= 10 * median_price OR 10 * precio_unitario <= median_price
