WITH due AS (
    FROM ventas_crudas
    WHERE fecha >= (SELECT coalesce(max(fecha), DATE '1900-01-01') FROM ventas_limpias)
)
SELECT *, 'kept' AS action FROM ventas_limpias ANTI JOIN due USING (id)
UNION ALL
SELECT due.*,
       CASE WHEN stored.id IS NULL THEN 'inserted' WHEN due = stored THEN 'kept' ELSE 'updated' END
FROM due LEFT JOIN ventas_limpias AS stored ON stored.id = due.id
