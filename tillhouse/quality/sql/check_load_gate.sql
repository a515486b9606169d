WITH days AS (
    SELECT fecha, fecha <= DATE '2025-09-18' AS due,
           coalesce(in_source, 0) AS in_source, coalesce(in_target, 0) AS in_target
    FROM (SELECT fecha, count(*) AS in_source FROM ventas_crudas GROUP BY fecha)
    FULL JOIN (SELECT fecha, count(*) AS in_target FROM ventas_limpias GROUP BY fecha) USING (fecha)
), conditions (condition, found, allowed) AS (
    SELECT 'days_behind', DATE '2025-09-18' - max(fecha), 1 FROM days WHERE due AND in_target > 0
    UNION ALL
    SELECT 'days_not_loaded', count(*), 0 FROM days WHERE due AND in_target = 0
    UNION ALL
    SELECT 'rows_lacking', coalesce(sum(greatest(in_source - in_target, 0)), 0), 0
    FROM days WHERE due
    UNION ALL
    SELECT 'rows_in_excess', coalesce(sum(greatest(in_target - in_source, 0)), 0), 0
    FROM days WHERE due
    UNION ALL
    SELECT 'future_rows', coalesce(sum(in_target), 0), 0 FROM days WHERE NOT due
)
SELECT condition, found::BIGINT AS found, allowed::BIGINT AS allowed,
       coalesce(found <= allowed, false) AS passed
FROM conditions
