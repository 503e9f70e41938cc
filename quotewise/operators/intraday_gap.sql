-- Every dated quote of another market with the official quote of its currency
-- in force at that moment, and the gap to it.
WITH official AS (
    SELECT moneda, fechaActualizacion AS since, venta, row_number() OVER (
        PARTITION BY moneda, fechaActualizacion ORDER BY fecha_carga DESC, compra DESC, venta DESC
    ) AS rn
    FROM silver_quotes
    WHERE tipo_dolar = 'oficial' AND moneda IS NOT NULL AND fechaActualizacion IS NOT NULL
)
SELECT
    q.tipo_dolar, q.moneda, q.fechaActualizacion, q.fecha_carga, q.venta,
    o.venta AS venta_oficial, o.since AS oficial_desde,
    (round_even(((q.venta - o.venta) / nullif(o.venta, 0)) * 100, 0) / 100 + 0.0) AS brecha
FROM (
    SELECT * FROM silver_quotes
    WHERE fechaActualizacion IS NOT NULL AND tipo_dolar IS NOT NULL AND tipo_dolar <> 'oficial'
) q
ASOF LEFT JOIN (SELECT * FROM official WHERE rn = 1) o
    ON q.moneda = o.moneda AND q.fechaActualizacion >= o.since
