WITH calendar AS (
    SELECT unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY))::DATE AS fecha
    FROM ventas_limpias
), counts AS (
    SELECT fecha, count(id) AS filas
    FROM calendar LEFT JOIN ventas_limpias USING (fecha)
    GROUP BY fecha
), judged AS (
    SELECT fecha, filas,
           ((lag(filas, 7) OVER days + lag(filas, 14) OVER days + lag(filas, 21) OVER days
             + lag(filas, 28) OVER days) * 0.25)::DECIMAL(18, 2) AS expected_filas
    FROM counts
    WINDOW days AS (ORDER BY fecha)
)
SELECT *, if(filas < expected_filas, 'low', 'high') AS direction
FROM judged
WHERE filas * 2 < expected_filas OR filas > expected_filas * 2
