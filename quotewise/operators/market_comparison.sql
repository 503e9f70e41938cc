-- Each market's latest dated quote and spread, ranked by sell price.
WITH latest AS (
    SELECT tipo_dolar, moneda, compra, venta, fecha, hora FROM (
        SELECT *, row_number() OVER (
            PARTITION BY tipo_dolar
            ORDER BY fecha DESC NULLS FIRST, hora DESC NULLS FIRST, moneda DESC NULLS FIRST,
                     compra DESC NULLS FIRST, venta DESC NULLS FIRST, fuente DESC NULLS FIRST
        ) AS rn
        FROM silver_quotes WHERE tipo_dolar IS NOT NULL AND fecha IS NOT NULL
    ) WHERE rn = 1
)
SELECT tipo_dolar, moneda, compra, venta, (round_even((venta - compra) * 100, 0) / 100 + 0.0) AS spread, fecha, hora,
       CAST(rank() OVER (ORDER BY venta DESC NULLS LAST) AS INTEGER) AS sell_rank
FROM latest
