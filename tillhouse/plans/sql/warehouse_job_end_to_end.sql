WITH corrections AS (
    SELECT * EXCLUDE (envio_id) FROM lote_ventas
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY envio_id DESC) = 1
), sales AS (
    SELECT cliente_id, fecha_venta::DATE AS fecha,
           coalesce(cantidad::DECIMAL(20, 0) * precio_unitario, 0) AS monto
    FROM (
        FROM raw_ventas ANTI JOIN corrections USING (id)
        UNION ALL BY NAME FROM corrections
        UNION ALL BY NAME FROM ventas_nuevas
    )
), mart AS (
    SELECT cliente_id, (SELECT max(fecha) FROM sales), sum(monto) AS total,
           dense_rank() OVER (ORDER BY total DESC)
    FROM sales
    WHERE fecha >= (SELECT max(fecha) - 90 FROM sales)
      AND cliente_id IN (SELECT id FROM raw_clientes UNION SELECT id FROM lote_clientes)
    GROUP BY cliente_id
    ORDER BY total DESC, cliente_id
    LIMIT 10
)
SELECT 'daily' AS layer, NULL::BIGINT AS cliente_id, fecha AS period, sum(monto) AS total,
       NULL::BIGINT AS ranking_top
FROM sales WHERE fecha IS NOT NULL GROUP BY fecha
UNION ALL
SELECT 'monthly', cliente_id, date_trunc('month', fecha)::DATE AS mes, sum(monto), NULL
FROM sales GROUP BY cliente_id, mes
UNION ALL
SELECT 'mart', * FROM mart
