WITH RECURSIVE days AS (
    SELECT fecha, count(*) AS n FROM ventas_crudas WHERE fecha > DATE '1900-01-01' GROUP BY fecha
), stretch_from AS (
    SELECT lag(fecha, 1, DATE '1900-01-01') OVER (ORDER BY fecha) AS watermark,
           fecha AS first_date,
           max(fecha) OVER ahead AS last_date,
           (sum(n) OVER ahead)::BIGINT AS inserted
    FROM days
    WINDOW ahead AS (ORDER BY fecha RANGE BETWEEN CURRENT ROW AND INTERVAL 179 DAYS FOLLOWING)
), loaded AS (
    SELECT 1 AS round_no, *, inserted AS target_rows
    FROM stretch_from
    WHERE watermark = DATE '1900-01-01'
    UNION ALL
    SELECT round_no + 1, stretch_from.*, target_rows + stretch_from.inserted
    FROM loaded JOIN stretch_from ON stretch_from.watermark = loaded.last_date
)
FROM loaded
