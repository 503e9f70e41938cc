-- Every cleaned quote beside the sell price of the official market's last
-- quote of its local date (NULL when that date has none).
WITH s AS (
    SELECT moneda, tipo_dolar, compra, venta, fuente, fecha, hora FROM silver_quotes
),
closes AS (
    SELECT fecha, venta AS venta_oficial FROM (
        SELECT fecha, venta, row_number() OVER (
            PARTITION BY fecha
            ORDER BY hora DESC NULLS FIRST, moneda DESC NULLS FIRST, compra DESC NULLS FIRST,
                     venta DESC NULLS FIRST, fuente DESC NULLS FIRST
        ) AS rn
        FROM s WHERE tipo_dolar = 'oficial' AND fecha IS NOT NULL
    ) WHERE rn = 1
)
SELECT s.*, c.venta_oficial
FROM s LEFT JOIN closes c ON s.fecha = c.fecha
