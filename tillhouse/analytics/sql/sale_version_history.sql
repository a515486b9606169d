WITH starts AS (
    FROM ventas_envios
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY (cliente_id, producto_id, fecha, monto) IS DISTINCT FROM
        lag((cliente_id, producto_id, fecha, monto))
            OVER (PARTITION BY id ORDER BY recibido_en, envio_id)
)
SELECT id, (row_number() OVER history)::INT AS version_no, cliente_id, producto_id, fecha, monto,
       recibido_en AS valid_from, lead(recibido_en) OVER history AS valid_to
FROM starts
WINDOW history AS (PARTITION BY id ORDER BY recibido_en, envio_id)
