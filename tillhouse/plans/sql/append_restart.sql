WITH target AS (
    SELECT *, false AS added FROM ventas_limpias
    UNION ALL
    SELECT *, true
    FROM ventas_crudas ANTI JOIN ventas_limpias USING (id)
    WHERE fecha >= (SELECT coalesce(max(fecha), DATE '1900-01-01') FROM ventas_limpias)
)
SELECT fecha, count(*) AS filas, sum(monto) AS total_monto, count(*) FILTER (added) AS inserted
FROM target
GROUP BY fecha
