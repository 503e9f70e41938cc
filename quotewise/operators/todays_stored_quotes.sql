-- Stored cleaned rows of the local date 2024-03-13.
SELECT moneda, tipo_dolar, compra, venta, fechaActualizacion, fecha_carga, fuente, fecha, hora
FROM silver_quotes
WHERE fecha = DATE '2024-03-13'
