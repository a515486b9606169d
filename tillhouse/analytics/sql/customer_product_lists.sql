WITH firsts AS (
    SELECT cliente_id, lower(trim(producto, ' ')) AS product, min(fecha_venta) AS first_bought
    FROM raw_ventas
    WHERE cliente_id IS NOT NULL AND fecha_venta IS NOT NULL AND trim(producto, ' ') <> ''
    GROUP BY ALL
)
SELECT cliente_id, count(*) AS product_count,
       string_agg(product, ' | ' ORDER BY first_bought, product) AS products
FROM firsts
GROUP BY cliente_id
