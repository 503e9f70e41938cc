-- The raw rows a refresh reads when there is no cleaned layer: all of them.
SELECT moneda, casa, nombre, compra, venta, fechaActualizacion, fecha_carga, fuente, load_date
FROM bronze_quotes
