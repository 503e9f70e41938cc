-- Rows written by each stage of one full run at 2024-03-13T18:00:00Z.
WITH one AS (
    SELECT DISTINCT response_id, received_at, status, body FROM quote_responses
),
arrays AS (
    SELECT *,
        coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false) AS is_array
    FROM one
),
elements AS (
    SELECT response_id, unnest(CASE WHEN status = 200 AND is_array THEN json_extract(body, '$[*]') END) AS e
    FROM arrays
),
checked AS (
    SELECT response_id,
        bool_and(json_type(e) = 'OBJECT') AS all_objects,
        bool_and(
            json_type(e) = 'OBJECT'
            AND list_has_all(['moneda', 'casa', 'nombre', 'compra', 'venta', 'fechaActualizacion'],
                             CASE WHEN json_type(e) = 'OBJECT' THEN json_keys(e) ELSE ['?'] END)
            AND (json_extract(e, '$.compra') IS NULL
                 OR json_type(json_extract(e, '$.compra')) IN ('NULL', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
                 OR (json_type(json_extract(e, '$.compra')) = 'VARCHAR'
                     AND regexp_full_match(json_extract_string(e, '$.compra'), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')))
            AND (json_extract(e, '$.venta') IS NULL
                 OR json_type(json_extract(e, '$.venta')) IN ('NULL', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
                 OR (json_type(json_extract(e, '$.venta')) = 'VARCHAR'
                     AND regexp_full_match(json_extract_string(e, '$.venta'), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')))
            AND (json_extract(e, '$.fechaActualizacion') IS NULL
                 OR json_type(json_extract(e, '$.fechaActualizacion')) = 'NULL'
                 OR (json_type(json_extract(e, '$.fechaActualizacion')) = 'VARCHAR'
                     AND regexp_full_match(json_extract_string(e, '$.fechaActualizacion'),
                         '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})')
                     AND try_cast(json_extract_string(e, '$.fechaActualizacion') AS TIMESTAMPTZ) IS NOT NULL))
        ) AS schema_ok
    FROM elements GROUP BY response_id
),
verdict AS (
    SELECT a.response_id, a.received_at, a.status, a.body,
        CASE
            WHEN a.status IS NULL OR a.status <> 200 THEN 'status'
            WHEN NOT a.is_array OR NOT coalesce(c.all_objects, true) THEN 'malformed'
            WHEN NOT coalesce(c.schema_ok, true) THEN 'schema'
        END AS reason
    FROM arrays a LEFT JOIN checked c ON a.response_id = c.response_id
),
accepted_elements AS (
    SELECT v.response_id, unnest(CASE WHEN v.reason IS NULL THEN json_extract(v.body, '$[*]') END) AS e
    FROM verdict v
),
loaded AS (
    SELECT
        json_extract_string(e, '$.moneda') AS moneda,
        json_extract_string(e, '$.casa') AS casa,
        json_extract_string(e, '$.nombre') AS nombre,
        CAST(json_extract_string(e, '$.compra') AS DOUBLE) AS compra,
        CAST(json_extract_string(e, '$.venta') AS DOUBLE) AS venta,
        CAST(json_extract_string(e, '$.fechaActualizacion') AS TIMESTAMPTZ) AS fechaActualizacion,
        TIMESTAMP '2024-03-13 15:00:00' AS fecha_carga,
        'quotes_api' AS fuente,
        DATE '2024-03-13' AS load_date
    FROM accepted_elements
),
all_bronze AS (
    SELECT * FROM bronze_quotes UNION ALL SELECT * FROM loaded
),
ws AS (
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS chars
),
mark AS (
    SELECT max(fecha_carga) AS mark FROM silver_quotes
),
increment AS (
    SELECT b.* FROM all_bronze b, mark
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
),
kept AS (
    SELECT c.* FROM cleaned c
    WHERE NOT EXISTS (
        SELECT 1 FROM snapshot s
        WHERE c.tipo_dolar IS NOT DISTINCT FROM s.tipo_dolar AND c.moneda IS NOT DISTINCT FROM s.moneda
          AND c.compra = s.compra AND c.venta = s.venta
    )
),
all_silver AS (
    SELECT * FROM silver_quotes UNION ALL SELECT * FROM kept
)
SELECT 'bronze' AS stage, CAST(count(*) AS BIGINT) AS rows_written FROM loaded
UNION ALL SELECT 'silver', CAST(count(*) AS BIGINT) FROM kept
UNION ALL SELECT 'gold', CAST(count(*) AS BIGINT) FROM all_silver
