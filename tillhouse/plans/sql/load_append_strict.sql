WITH due AS (
    FROM ventas_crudas
    WHERE fecha > (SELECT coalesce(max(fecha), DATE '1900-01-01') FROM ventas_limpias)
)
SELECT *, false AS inserted FROM ventas_limpias
UNION ALL
SELECT *, true FROM due WHERE NOT EXISTS (FROM due JOIN ventas_limpias USING (id))
