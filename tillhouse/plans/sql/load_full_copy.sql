SELECT *, id NOT IN (SELECT id FROM ventas_limpias) AS inserted FROM ventas_crudas
