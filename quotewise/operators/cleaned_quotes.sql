-- Cleaned quotes of the whole raw log: names normalised, rows missing a price
-- dropped, the first raw row kept per quote key, local date and time added.
WITH ws AS (
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS chars
),
normalised AS (
    SELECT
        trim(upper(moneda), (SELECT chars FROM ws)) AS moneda,
        CASE WHEN trim(lower(casa), (SELECT chars FROM ws)) = 'contadoconliqui' THEN 'ccl'
             ELSE trim(lower(casa), (SELECT chars FROM ws)) END AS tipo_dolar,
        CASE WHEN isnan(compra) THEN NULL ELSE compra END AS compra,
        CASE WHEN isnan(venta) THEN NULL ELSE venta END AS venta,
        fechaActualizacion,
        fecha_carga,
        fuente
    FROM bronze_quotes
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY tipo_dolar, moneda, fechaActualizacion
        ORDER BY fecha_carga ASC NULLS LAST, compra ASC NULLS LAST, venta ASC NULLS LAST, fuente ASC NULLS LAST
    ) AS rn
    FROM normalised
    WHERE compra IS NOT NULL AND venta IS NOT NULL
)
SELECT
    moneda, tipo_dolar, compra, venta, fechaActualizacion, fecha_carga, fuente,
    CAST(timezone('America/Argentina/Buenos_Aires', fechaActualizacion) AS DATE) AS fecha,
    strftime(timezone('America/Argentina/Buenos_Aires', fechaActualizacion), '%H:%M:%S.%f') AS hora
FROM ranked
WHERE rn = 1
