-- Raw-log rows a load at 2024-03-13T18:00:00Z appends: every quote of every
-- accepted response, stamped 15:00:00 local time with the feed's source label.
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
)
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
