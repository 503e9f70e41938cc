-- Per load day of the raw log: raw rows, rows missing a price, copies the
-- dedup drops (at their own load day) and rows kept (at the kept row's day).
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
        fechaActualizacion, fecha_carga, fuente, load_date
    FROM bronze_quotes
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY tipo_dolar, moneda, fechaActualizacion
        ORDER BY fecha_carga ASC NULLS LAST, compra ASC NULLS LAST, venta ASC NULLS LAST, fuente ASC NULLS LAST
    ) AS rn
    FROM normalised
    WHERE compra IS NOT NULL AND venta IS NOT NULL
),
per_day AS (
    SELECT load_date, count(*) AS raw_rows,
           count(*) FILTER (WHERE compra IS NULL OR venta IS NULL) AS missing_price
    FROM normalised GROUP BY load_date
),
kept AS (
    SELECT load_date, count(*) AS kept_rows FROM ranked WHERE rn = 1 GROUP BY load_date
)
SELECT p.load_date,
       CAST(p.raw_rows AS BIGINT) AS raw_rows,
       CAST(p.missing_price AS BIGINT) AS missing_price,
       CAST(p.raw_rows - p.missing_price - coalesce(k.kept_rows, 0) AS BIGINT) AS duplicate_rows,
       CAST(coalesce(k.kept_rows, 0) AS BIGINT) AS kept_rows
FROM per_day p LEFT JOIN kept k ON p.load_date IS NOT DISTINCT FROM k.load_date
