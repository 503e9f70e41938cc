-- Daily closing gap of each non-official market to that day's official close.
WITH closes AS (
    SELECT fecha, venta AS venta_oficial FROM (
        SELECT fecha, venta, row_number() OVER (
            PARTITION BY fecha
            ORDER BY hora DESC NULLS FIRST, moneda DESC NULLS FIRST, compra DESC NULLS FIRST,
                     venta DESC NULLS FIRST, fuente DESC NULLS FIRST
        ) AS rn
        FROM silver_quotes WHERE tipo_dolar = 'oficial' AND fecha IS NOT NULL
    ) WHERE rn = 1
),
market_close AS (
    SELECT tipo_dolar, fecha, venta FROM (
        SELECT *, row_number() OVER (
            PARTITION BY tipo_dolar, fecha
            ORDER BY hora DESC NULLS FIRST, moneda DESC NULLS FIRST, compra DESC NULLS FIRST,
                     venta DESC NULLS FIRST, fuente DESC NULLS FIRST
        ) AS rn
        FROM silver_quotes
        WHERE tipo_dolar IS NOT NULL AND tipo_dolar <> 'oficial' AND fecha IS NOT NULL
    ) WHERE rn = 1
)
SELECT m.tipo_dolar, m.fecha, (round_even(((m.venta - c.venta_oficial) / nullif(c.venta_oficial, 0)) * 100, 0) / 100 + 0.0) AS brecha_oficial
FROM market_close m LEFT JOIN closes c ON m.fecha = c.fecha
