-- Metrics of every cleaned quote: spread, mid price, change against the
-- previous quote of the same market, trend, and gap to the day's official close.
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
),
lagged AS (
    SELECT s.*,
        CASE WHEN tipo_dolar IS NOT NULL THEN lag(venta) OVER w END AS venta_anterior,
        CASE WHEN tipo_dolar IS NOT NULL THEN lag(compra) OVER w END AS compra_anterior
    FROM s
    WINDOW w AS (
        PARTITION BY tipo_dolar
        ORDER BY fecha ASC NULLS LAST, hora ASC NULLS LAST, moneda ASC NULLS LAST,
                 compra ASC NULLS LAST, venta ASC NULLS LAST, fuente ASC NULLS LAST
    )
),
m AS (
    SELECT l.*, c.venta_oficial,
        (round_even((l.venta - l.venta_anterior) * 100, 0) / 100 + 0.0) AS variacion_absoluta
    FROM lagged l LEFT JOIN closes c ON l.fecha = c.fecha
)
SELECT
    moneda, tipo_dolar, compra, venta, fuente, fecha, hora,
    (round_even((venta - compra) * 100, 0) / 100 + 0.0) AS spread,
    (round_even(((venta - compra) / nullif(venta, 0)) * 100, 0) / 100 + 0.0) AS spread_porcentual,
    venta_anterior,
    variacion_absoluta,
    (round_even(((venta - venta_anterior) / nullif(venta_anterior, 0)) * 100, 0) / 100 + 0.0) AS variacion_porcentual,
    compra_anterior,
    (round_even((compra - compra_anterior) * 100, 0) / 100 + 0.0) AS variacion_absoluta_compra,
    (round_even(((compra - compra_anterior) / nullif(compra_anterior, 0)) * 100, 0) / 100 + 0.0) AS variacion_porcentual_compra,
    (round_even(((compra + venta) / 2) * 100, 0) / 100 + 0.0) AS precio_promedio,
    CASE WHEN variacion_absoluta > 0 THEN 'Sube' WHEN variacion_absoluta < 0 THEN 'Baja' ELSE 'Sin cambios' END AS tendencia,
    (round_even(((venta - venta_oficial) / nullif(venta_oficial, 0)) * 100, 0) / 100 + 0.0) AS brecha_oficial
FROM m
