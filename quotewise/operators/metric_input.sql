-- The cleaned layer without its event and load times.
SELECT moneda, tipo_dolar, compra, venta, fuente, fecha, hora
FROM silver_quotes
