SELECT *, false AS inserted FROM raw_clientes
UNION ALL
SELECT * EXCLUDE (envio_id), true
FROM lote_clientes ANTI JOIN raw_clientes USING (id)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY envio_id) = 1
