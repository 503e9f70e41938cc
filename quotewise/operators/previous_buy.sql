-- Every cleaned quote with the buy price of the previous quote of its market,
-- across days and currencies, in series order; NULL for the first quote and
-- for rows without a market.
SELECT moneda, tipo_dolar, compra, venta, fuente, fecha, hora,
    CASE WHEN tipo_dolar IS NOT NULL THEN lag(compra) OVER (
        PARTITION BY tipo_dolar
        ORDER BY fecha ASC NULLS LAST, hora ASC NULLS LAST, moneda ASC NULLS LAST,
                 compra ASC NULLS LAST, venta ASC NULLS LAST, fuente ASC NULLS LAST
    ) END AS compra_anterior
FROM silver_quotes
