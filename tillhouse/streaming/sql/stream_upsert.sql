WITH latest AS (
    SELECT id, cliente_id, producto_id, fecha, monto
    FROM ventas_envios
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY recibido_en DESC, envio_id DESC) = 1
)
FROM latest UNION ALL FROM ventas_limpias ANTI JOIN latest USING (id)
