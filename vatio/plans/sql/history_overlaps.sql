WITH h AS (
  SELECT file_path, line_no,
         timezone('UTC', try_strptime(instante, '%Y-%m-%d %H:%M:%S')) AS instante,
         contenedor, metrica, try_cast(valor AS DOUBLE) AS valor, unidad
  FROM metric_history WHERE file_path LIKE '%.csv')
SELECT instante, contenedor, metrica, count(*) AS copias, count(DISTINCT file_path) AS archivos,
       min(valor) FILTER (WHERE valor <> 'NaN'::DOUBLE) AS valor_min,
       max(valor) FILTER (WHERE valor <> 'NaN'::DOUBLE) AS valor_max
FROM h WHERE instante IS NOT NULL GROUP BY ALL HAVING count(*) > 1
