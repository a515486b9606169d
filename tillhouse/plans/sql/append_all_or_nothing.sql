WITH RECURSIVE per_id AS (
    SELECT recibido_en::DATE AS delivery, id, count(*) AS copies,
           count(*) FILTER (id IS NULL OR cliente_id IS NULL OR producto_id IS NULL
                            OR fecha IS NULL OR monto IS NULL) AS nulls
    FROM ventas_envios
    GROUP BY ALL
), deliveries AS (
    SELECT row_number() OVER (ORDER BY delivery) AS step, delivery,
           sum(copies)::BIGINT AS offered, sum(nulls)::BIGINT AS null_rows,
           count(id) FILTER (copies > 1) AS repeated_ids, list(id) AS ids
    FROM per_id
    GROUP BY delivery
), target AS (
    SELECT 0::BIGINT AS step, 0::BIGINT AS known_ids, false AS committed,
           coalesce(list(id), []) AS held
    FROM ventas_limpias
    UNION ALL
    SELECT deliveries.step, len(list_intersect(ids, held)) AS known,
           null_rows + repeated_ids + known = 0 AS sound, if(sound, held || ids, held)
    FROM target JOIN deliveries ON deliveries.step = target.step + 1
)
SELECT delivery, offered, null_rows, repeated_ids, known_ids, committed, len(held) AS target_rows
FROM deliveries JOIN target USING (step)
