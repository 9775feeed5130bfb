WITH h AS (
  SELECT file_path, line_no,
         timezone('UTC', try_strptime(instante, '%Y-%m-%d %H:%M:%S')) AS instante,
         contenedor, metrica, try_cast(valor AS DOUBLE) AS valor, unidad
  FROM metric_history WHERE file_path LIKE '%.csv')
SELECT CASE WHEN instante < TIMESTAMPTZ '2026-03-02 07:57:30+00' THEN 'antes' ELSE 'despues' END AS periodo,
       contenedor, metrica, round(avg(valor), 3) AS valor_medio, round(max(valor), 3) AS valor_maximo
FROM h GROUP BY ALL ORDER BY metrica NULLS LAST, contenedor NULLS LAST, periodo
