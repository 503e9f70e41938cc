-- The official market's closing sell price per local date (any currency).
SELECT fecha, venta AS venta_oficial FROM (
    SELECT fecha, venta, row_number() OVER (
        PARTITION BY fecha
        ORDER BY hora DESC NULLS FIRST, moneda DESC NULLS FIRST, compra DESC NULLS FIRST,
                 venta DESC NULLS FIRST, fuente DESC NULLS FIRST
    ) AS rn
    FROM silver_quotes WHERE tipo_dolar = 'oficial' AND fecha IS NOT NULL
) WHERE rn = 1
