WITH source AS (
    SELECT recibido_en::DATE AS delivery, fecha
    FROM ventas_envios
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY recibido_en, envio_id) = 1
), runs AS (
    SELECT delivery,
           (SELECT greatest(max(fecha), DATE '1900-01-01')
            FROM source WHERE source.delivery < arrived.delivery) AS watermark
    FROM (SELECT NULL::DATE AS delivery
          UNION SELECT recibido_en::DATE FROM ventas_envios) AS arrived
), loads AS (
    SELECT delivery, watermark, count(fecha) AS taken_in,
           count(*) FILTER (fecha > watermark) AS inserted,
           min(fecha) FILTER (fecha > watermark) AS first_day,
           max(fecha) FILTER (fecha > watermark) AS last_day
    FROM runs LEFT JOIN source USING (delivery)
    GROUP BY ALL
)
SELECT (row_number() OVER so_far - 1)::INT AS run_no, delivery, watermark, inserted,
       (sum(taken_in) OVER so_far)::BIGINT AS filas_crudas,
       (sum(inserted) OVER so_far)::BIGINT AS filas_limpias,
       min(first_day) OVER so_far AS min_fecha,
       max(last_day) OVER so_far AS max_fecha
FROM loads
WINDOW so_far AS (ORDER BY delivery NULLS FIRST)
