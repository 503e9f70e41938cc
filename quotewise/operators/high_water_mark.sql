-- The greatest load time in the cleaned layer (NULL when it has no rows).
SELECT max(fecha_carga) AS mark FROM silver_quotes
