WITH RECURSIVE messages AS (
    SELECT dense_rank() OVER (ORDER BY recibido_en::DATE) AS step, *
    FROM ventas_envios
    WHERE COLUMNS(*) IS NOT NULL
), target AS (
    -- The whole target after each delivery, plus one empty row that keeps an empty target going.
    SELECT 0::BIGINT AS step, NULL::BIGINT AS id, NULL::BIGINT AS cliente_id,
           NULL::BIGINT AS producto_id, NULL::DATE AS fecha, NULL::DECIMAL(12, 2) AS monto
    UNION ALL (
        SELECT * REPLACE (step + 1 AS step)
        FROM target
        WHERE step < (SELECT max(step) FROM messages)
        UNION ALL
        SELECT step, id, cliente_id, producto_id, fecha, monto
        FROM messages ANTI JOIN target USING (id)
        WHERE step = (SELECT max(step) + 1 FROM target)
          AND fecha >= (SELECT coalesce(max(fecha), DATE '1900-01-01') FROM target)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY recibido_en, envio_id) = 1
    )
)
SELECT * EXCLUDE (step)
FROM target
WHERE id IS NOT NULL AND step = (SELECT max(step) FROM messages)
