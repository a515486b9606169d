SELECT (SELECT count(*) FROM ventas_crudas) AS filas_crudas,
       count(*) AS filas_limpias,
       count(*) = (SELECT count(*) FROM ventas_crudas) AS counts_match,
       min(fecha) AS min_fecha_limpias,
       max(fecha) AS max_fecha_limpias
FROM ventas_limpias
