SELECT *, false AS inserted FROM ventas_limpias
UNION ALL
SELECT *, true FROM ventas_crudas ANTI JOIN ventas_limpias USING (id)
