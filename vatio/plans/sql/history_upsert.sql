WITH h AS (
  SELECT file_path, line_no,
         timezone('UTC', try_strptime(instante, '%Y-%m-%d %H:%M:%S')) AS instante,
         contenedor, metrica, try_cast(valor AS DOUBLE) AS valor, unidad
  FROM metric_history WHERE file_path LIKE '%.csv'),
w AS (SELECT instante, contenedor, metrica,
             arg_max({'valor': valor, 'unidad': unidad}, file_path || '|' || lpad(CAST(line_no AS VARCHAR), 12, '0')) AS r
      FROM h WHERE instante IS NOT NULL GROUP BY instante, contenedor, metrica)
SELECT instante, contenedor, metrica, r.valor AS valor, r.unidad AS unidad FROM w
