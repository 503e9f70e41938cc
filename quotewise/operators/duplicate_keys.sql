-- Quote keys (NULL matching NULL) held by two or more cleaned rows.
SELECT tipo_dolar, moneda, fechaActualizacion,
       CAST(count(*) AS BIGINT) AS copies,
       min(fecha_carga) AS first_load,
       max(fecha_carga) AS last_load,
       CAST(count(DISTINCT (compra, venta)) AS BIGINT) AS distinct_prices
FROM silver_quotes
GROUP BY tipo_dolar, moneda, fechaActualizacion
HAVING count(*) >= 2
