-- Closing buy, sell and mid price of each market on each local date.
SELECT tipo_dolar, fecha, moneda, compra, venta, (round_even(((compra + venta) / 2) * 100, 0) / 100 + 0.0) AS precio_promedio
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY tipo_dolar, fecha
        ORDER BY hora DESC NULLS FIRST, moneda DESC NULLS FIRST, compra DESC NULLS FIRST,
                 venta DESC NULLS FIRST, fuente DESC NULLS FIRST
    ) AS rn
    FROM silver_quotes WHERE tipo_dolar IS NOT NULL AND fecha IS NOT NULL
) WHERE rn = 1
