-- Cleaned rows of the official market.
SELECT moneda, tipo_dolar, compra, venta, fechaActualizacion, fecha_carga, fuente, fecha, hora
FROM silver_quotes
WHERE tipo_dolar = 'oficial'
