WITH control AS (
    SELECT count(*) > 0 AS present, max(last_loaded_date) AS stored,
           coalesce(stored, DATE '1900-01-01') AS watermark
    FROM etl_control
    WHERE proceso = 'ventas_limpias'
), due AS (
    FROM ventas_crudas WHERE fecha >= (SELECT watermark FROM control)
)
SELECT *,
       (SELECT watermark FROM control) AS watermark_before,
       if((SELECT present FROM control), (SELECT max(fecha) FROM due), NULL) AS watermark_after
FROM due ANTI JOIN ventas_limpias USING (id)
