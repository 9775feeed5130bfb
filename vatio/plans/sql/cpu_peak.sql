WITH h AS (
  SELECT file_path, line_no,
         timezone('UTC', try_strptime(instante, '%Y-%m-%d %H:%M:%S')) AS instante,
         contenedor, metrica, try_cast(valor AS DOUBLE) AS valor, unidad
  FROM metric_history WHERE file_path LIKE '%.csv')
SELECT contenedor, round(max(valor), 3) AS cpu_max_percent FROM h WHERE metrica = 'cpu_usage'
GROUP BY contenedor ORDER BY cpu_max_percent DESC NULLS LAST, contenedor NULLS LAST
