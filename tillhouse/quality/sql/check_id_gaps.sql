WITH neighbours AS (
    SELECT lag(id) OVER (ORDER BY id) AS below, id AS above FROM ventas_limpias
)
SELECT below + 1 AS first_id, above - 1 AS last_id, above - 1 - below AS missing_ids,
       count(id) AS in_source
FROM (FROM neighbours WHERE below + 1 < above)
LEFT JOIN ventas_crudas ON id > below AND id < above
GROUP BY ALL
