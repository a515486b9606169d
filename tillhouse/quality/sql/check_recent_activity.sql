SELECT DATE '2025-09-18' - 90 AS since, count(*) AS dentro_90d
FROM raw_ventas
WHERE fecha_venta >= DATE '2025-09-18' - 90
