WITH h AS (
  SELECT file_path, line_no,
         timezone('UTC', try_strptime(instante, '%Y-%m-%d %H:%M:%S')) AS instante,
         contenedor, metrica, try_cast(valor AS DOUBLE) AS valor, unidad
  FROM metric_history WHERE file_path LIKE '%.csv')
SELECT contenedor, round(avg(valor), 3) AS memoria_media_mib FROM h WHERE metrica = 'memory_usage'
GROUP BY contenedor ORDER BY memoria_media_mib DESC NULLS LAST, contenedor NULLS LAST
