WITH reads (read_no) AS (VALUES (1), (2)),
customers AS (
    SELECT read_no, id FROM reads, raw_clientes
    UNION SELECT 2, id FROM lote_clientes WHERE id IS NOT NULL
), sales AS (
    SELECT read_no, cliente_id, fecha_venta::DATE AS fecha,
           coalesce(cantidad::DECIMAL(20, 0) * precio_unitario, 0) AS monto
    FROM (
        FROM reads, raw_ventas
        UNION ALL
        SELECT 2, * EXCLUDE (envio_id)
        FROM lote_ventas ANTI JOIN raw_ventas USING (id)
        WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY envio_id) = 1
    )
), months AS (
    SELECT read_no, sum(monto) FROM sales GROUP BY read_no, cliente_id, date_trunc('month', fecha)
), recent AS (
    FROM sales QUALIFY fecha >= max(fecha) OVER (PARTITION BY read_no) - 90
), mart AS (
    SELECT recent.read_no, sum(monto) AS total
    FROM recent JOIN customers ON customers.read_no = recent.read_no AND id = cliente_id
    GROUP BY recent.read_no, cliente_id
    QUALIFY row_number() OVER (PARTITION BY recent.read_no ORDER BY total DESC) <= 10
), shown (view_name, seen_in, monto) AS (
    SELECT 'stg_ventas', read_no, monto FROM sales
    UNION ALL SELECT 'stg_clientes', read_no, NULL FROM customers
    UNION ALL SELECT 'int_ingresos_mensuales_v1', * FROM months
    UNION ALL SELECT 'int_ingresos_mensuales_v2', * FROM months
    UNION ALL SELECT 'mart_top_clientes', * FROM mart
), views (name) AS (
    VALUES ('stg_ventas'), ('stg_clientes'), ('int_ingresos_mensuales_v1'),
           ('int_ingresos_mensuales_v2'), ('mart_top_clientes')
)
SELECT read_no, name AS view_name, count(seen_in) AS row_count,
       CASE WHEN name <> 'stg_clientes' THEN coalesce(sum(monto), 0) END AS total_monto
FROM reads CROSS JOIN views LEFT JOIN shown ON seen_in = read_no AND view_name = name
GROUP BY read_no, name
