WITH h AS (
  SELECT DISTINCT contenedor, metrica, timezone('UTC', try_strptime(instante, '%Y-%m-%d %H:%M:%S')) AS instante
  FROM metric_history WHERE file_path LIKE '%.csv'),
l AS (SELECT contenedor, metrica, instante,
             lag(instante) OVER (PARTITION BY contenedor, metrica ORDER BY instante) AS desde
      FROM h WHERE instante IS NOT NULL)
SELECT contenedor, metrica, desde, instante AS hasta, CAST(epoch(instante) - epoch(desde) AS BIGINT) AS segundos
FROM l WHERE desde IS NOT NULL AND epoch(instante) - epoch(desde) > 60
