WITH h AS (
  SELECT file_path, line_no,
         timezone('UTC', try_strptime(instante, '%Y-%m-%d %H:%M:%S')) AS instante,
         contenedor, metrica, try_cast(valor AS DOUBLE) AS valor, unidad
  FROM metric_history WHERE file_path LIKE '%.csv'),
latest AS (SELECT * FROM cpu_forecasts WHERE generado_en = (SELECT max(generado_en) FROM cpu_forecasts)),
t AS (SELECT contenedor, max(pendiente_pct_min) AS m FROM latest GROUP BY contenedor),
r AS (SELECT contenedor, round(avg(valor) FILTER (WHERE metrica = 'memory_usage'), 3) AS memoria_media_mib,
             round(max(valor) FILTER (WHERE metrica = 'cpu_usage'), 3) AS cpu_max_percent
      FROM h GROUP BY contenedor)
SELECT r.contenedor, memoria_media_mib, cpu_max_percent,
       CASE WHEN t.contenedor IS NULL THEN NULL WHEN t.m > 0.01 THEN 'tendencia_ascendente'
            WHEN t.m < -0.01 THEN 'tendencia_descendente' ELSE 'tendencia_estable' END AS tendencia_futura
FROM r LEFT JOIN t ON r.contenedor = t.contenedor
