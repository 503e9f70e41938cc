-- Position of every cleaned quote in its market's series (NULL market: one more series).
SELECT tipo_dolar,
       CAST(row_number() OVER (
           PARTITION BY tipo_dolar
           ORDER BY fecha ASC NULLS LAST, hora ASC NULLS LAST, moneda ASC NULLS LAST,
                    compra ASC NULLS LAST, venta ASC NULLS LAST, fuente ASC NULLS LAST
       ) AS BIGINT) AS pos,
       fecha, hora, moneda, compra, venta, fuente
FROM silver_quotes
