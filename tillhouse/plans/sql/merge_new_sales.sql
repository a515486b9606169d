SELECT *, false AS inserted FROM raw_ventas
UNION ALL
SELECT * EXCLUDE (envio_id), true
FROM lote_ventas ANTI JOIN raw_ventas USING (id)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY envio_id) = 1
