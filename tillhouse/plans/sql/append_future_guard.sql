SELECT *, if(fecha <= DATE '2025-09-18', 'loaded', 'held') AS status
FROM ventas_crudas ANTI JOIN ventas_limpias USING (id)
WHERE fecha >= (
    SELECT coalesce(max(fecha), DATE '1900-01-01')
    FROM ventas_limpias
    WHERE fecha <= DATE '2025-09-18'
)
