SELECT fecha, coalesce(source.n, 0) AS filas_crudas, coalesce(target.n, 0) AS filas_limpias,
       filas_crudas - filas_limpias AS shortfall
FROM (SELECT fecha, count(*) AS n FROM ventas_crudas GROUP BY fecha) AS source
FULL JOIN (SELECT fecha, count(*) AS n FROM ventas_limpias GROUP BY fecha) AS target USING (fecha)
ORDER BY fecha DESC
