WITH counted AS (
    SELECT fecha, 'before' AS kind FROM ventas_limpias
    UNION ALL SELECT fecha, 'removed' FROM (FROM ventas_limpias EXCEPT FROM ventas_crudas)
    UNION ALL SELECT fecha, 'added' FROM (FROM ventas_crudas EXCEPT FROM ventas_limpias)
    UNION ALL SELECT fecha, 'after' FROM ventas_crudas
)
SELECT fecha, count(*) FILTER (kind = 'before') AS rows_before,
       count(*) FILTER (kind = 'removed') AS rows_removed,
       count(*) FILTER (kind = 'added') AS rows_added,
       count(*) FILTER (kind = 'after') AS rows_after
FROM counted
GROUP BY fecha
HAVING rows_removed + rows_added > 0
