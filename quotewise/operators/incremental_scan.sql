-- Raw rows loaded strictly after the cleaned layer's high-water mark.
WITH mark AS (SELECT max(fecha_carga) AS mark FROM silver_quotes)
SELECT b.* FROM bronze_quotes b, mark
WHERE mark.mark IS NULL OR b.fecha_carga > mark.mark
