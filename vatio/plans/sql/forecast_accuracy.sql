WITH h AS (
  SELECT file_path, line_no,
         timezone('UTC', try_strptime(instante, '%Y-%m-%d %H:%M:%S')) AS instante,
         contenedor, metrica, try_cast(valor AS DOUBLE) AS valor, unidad
  FROM metric_history WHERE file_path LIKE '%.csv'),
c AS (SELECT file_path, line_no, instante, contenedor, valor FROM h
      WHERE metrica = 'cpu_usage' AND instante IS NOT NULL AND valor IS NOT NULL
        AND valor <> 'NaN'::DOUBLE AND NOT isinf(valor)),
d AS (SELECT contenedor, instante,
             arg_max(valor, file_path || '|' || lpad(CAST(line_no AS VARCHAR), 12, '0')) AS valor
      FROM c GROUP BY contenedor, instante),
p AS (SELECT DISTINCT * FROM cpu_forecasts WHERE valor_predicho IS NOT NULL)
SELECT p.generado_en, p.contenedor, count(*) AS puntos, avg(abs(p.valor_predicho - d.valor)) AS error_medio_abs,
       avg(p.valor_predicho - d.valor) AS sesgo
FROM p JOIN d ON p.contenedor = d.contenedor AND p.instante_prediccion = d.instante
GROUP BY p.generado_en, p.contenedor
