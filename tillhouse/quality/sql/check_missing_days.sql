WITH gaps AS (
    SELECT lag(fecha) OVER (ORDER BY fecha) + 1 AS gap_start, fecha - 1 AS gap_end
    FROM (SELECT DISTINCT fecha FROM ventas_limpias)
    QUALIFY gap_start <= gap_end
)
SELECT gap_start, gap_end, (gap_end - gap_start + 1)::INT AS gap_days, count(id) AS source_rows
FROM gaps LEFT JOIN ventas_crudas ON fecha BETWEEN gap_start AND gap_end
GROUP BY ALL
