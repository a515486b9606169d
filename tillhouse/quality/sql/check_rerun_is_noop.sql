WITH source AS (
    SELECT monto, id IN (SELECT id FROM ventas_limpias) AS known,
           fecha - (SELECT coalesce(max(fecha), DATE '1900-01-01') FROM ventas_limpias)
               AS days_ahead
    FROM ventas_crudas
), rules (rule, refused, least_ahead) AS (
    SELECT 'strict', EXISTS (FROM source WHERE known AND days_ahead >= 1), 1
    UNION ALL SELECT 'overlap', false, 0
    UNION ALL SELECT 'missing', false, NULL
), outcomes AS (
    SELECT rule, refused, monto,
           NOT refused AND coalesce(days_ahead >= least_ahead, true) AS inserted
    FROM rules LEFT JOIN source ON NOT known
)
SELECT rule, refused, count(monto) FILTER (inserted) AS first_run, 0::BIGINT AS second_run,
       count(monto) FILTER (NOT inserted) AS left_missing,
       coalesce(sum(monto) FILTER (NOT inserted), 0) AS left_monto
FROM outcomes
GROUP BY rule, refused
