-- Today's (2024-03-13, local) newest stored prices per market and currency.
SELECT tipo_dolar, moneda, compra, venta FROM (
    SELECT *, row_number() OVER (
        PARTITION BY tipo_dolar, moneda
        ORDER BY fechaActualizacion DESC NULLS FIRST, fecha_carga DESC NULLS FIRST,
                 compra DESC NULLS FIRST, venta DESC NULLS FIRST
    ) AS rn
    FROM silver_quotes WHERE fecha = DATE '2024-03-13'
) WHERE rn = 1
