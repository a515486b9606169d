WITH ids AS (SELECT id, count(*) AS row_count FROM ventas_envios GROUP BY id)
SELECT 'null_key' AS problem, * FROM ids WHERE id IS NULL
UNION ALL
SELECT 'repeated_key', * FROM ids WHERE id IS NOT NULL AND row_count > 1
UNION ALL
SELECT 'already_loaded', * FROM ids SEMI JOIN ventas_limpias USING (id)
