SELECT date_trunc('hour', recibido_en) AS hora,
       count(*) AS messages,
       count(*) FILTER (id IS NULL OR cliente_id IS NULL OR producto_id IS NULL
                        OR fecha IS NULL OR monto IS NULL) AS incomplete,
       count(*) FILTER (fecha < recibido_en::DATE) AS late
FROM (SELECT DISTINCT * FROM ventas_envios)
GROUP BY hora
