-- Published daily closes and official gaps that a refresh on 2024-03-13 revises.
WITH appended AS (
    WITH ws AS (
        SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS chars
    ),
    mark AS (
        SELECT max(fecha_carga) AS mark FROM silver_quotes
    ),
    increment AS (
        SELECT b.* FROM bronze_quotes b, mark
        WHERE mark.mark IS NULL OR b.fecha_carga > mark.mark
    ),
    normalised AS (
        SELECT
            trim(upper(moneda), (SELECT chars FROM ws)) AS moneda,
            CASE WHEN trim(lower(casa), (SELECT chars FROM ws)) = 'contadoconliqui' THEN 'ccl'
                 ELSE trim(lower(casa), (SELECT chars FROM ws)) END AS tipo_dolar,
            CASE WHEN isnan(compra) THEN NULL ELSE compra END AS compra,
            CASE WHEN isnan(venta) THEN NULL ELSE venta END AS venta,
            fechaActualizacion, fecha_carga, fuente
        FROM increment
    ),
    ranked AS (
        SELECT *, row_number() OVER (
            PARTITION BY tipo_dolar, moneda, fechaActualizacion
            ORDER BY fecha_carga ASC NULLS LAST, compra ASC NULLS LAST, venta ASC NULLS LAST, fuente ASC NULLS LAST
        ) AS rn
        FROM normalised
        WHERE compra IS NOT NULL AND venta IS NOT NULL
    ),
    cleaned AS (
        SELECT
            moneda, tipo_dolar, compra, venta, fechaActualizacion, fecha_carga, fuente,
            CAST(timezone('America/Argentina/Buenos_Aires', fechaActualizacion) AS DATE) AS fecha,
            strftime(timezone('America/Argentina/Buenos_Aires', fechaActualizacion), '%H:%M:%S.%f') AS hora
        FROM ranked
        WHERE rn = 1
    ),
    snapshot AS (
        SELECT tipo_dolar, moneda, compra, venta FROM (
            SELECT *, row_number() OVER (
                PARTITION BY tipo_dolar, moneda
                ORDER BY fechaActualizacion DESC NULLS FIRST, fecha_carga DESC NULLS FIRST,
                         compra DESC NULLS FIRST, venta DESC NULLS FIRST
            ) AS rn
            FROM silver_quotes WHERE fecha = DATE '2024-03-13'
        ) WHERE rn = 1
    )
    SELECT c.* FROM cleaned c
    WHERE NOT EXISTS (
        SELECT 1 FROM snapshot s
        WHERE c.tipo_dolar IS NOT DISTINCT FROM s.tipo_dolar AND c.moneda IS NOT DISTINCT FROM s.moneda
          AND c.compra = s.compra AND c.venta = s.venta
    )
),
new_layer AS (
    SELECT * FROM silver_quotes UNION ALL SELECT * FROM appended
),
new_metrics AS (
    WITH s AS (
        SELECT moneda, tipo_dolar, compra, venta, fuente, fecha, hora FROM new_layer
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
),
old_metrics AS (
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
),
old_closes AS (
    SELECT tipo_dolar, fecha, venta, brecha_oficial, row_number() OVER (
        PARTITION BY tipo_dolar, fecha
        ORDER BY hora DESC NULLS FIRST, moneda DESC NULLS FIRST, compra DESC NULLS FIRST,
                 venta DESC NULLS FIRST, fuente DESC NULLS FIRST
    ) AS rn
    FROM old_metrics WHERE tipo_dolar IS NOT NULL AND fecha IS NOT NULL
),
new_closes AS (
    SELECT tipo_dolar, fecha, venta, brecha_oficial, row_number() OVER (
        PARTITION BY tipo_dolar, fecha
        ORDER BY hora DESC NULLS FIRST, moneda DESC NULLS FIRST, compra DESC NULLS FIRST,
                 venta DESC NULLS FIRST, fuente DESC NULLS FIRST
    ) AS rn
    FROM new_metrics WHERE tipo_dolar IS NOT NULL AND fecha IS NOT NULL
)
SELECT tipo_dolar, fecha, o.venta AS venta_old, n.venta AS venta_new,
    o.brecha_oficial AS brecha_old, n.brecha_oficial AS brecha_new
FROM (SELECT * FROM old_closes WHERE rn = 1) o
JOIN (SELECT * FROM new_closes WHERE rn = 1) n USING (tipo_dolar, fecha)
WHERE o.venta IS DISTINCT FROM n.venta OR o.brecha_oficial IS DISTINCT FROM n.brecha_oficial
