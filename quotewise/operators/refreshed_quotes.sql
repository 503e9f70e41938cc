-- Rows an incremental refresh on 2024-03-13 appends: the cleaned increment
-- minus rows repeating today's stored prices of their series.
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
