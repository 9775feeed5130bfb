WITH h AS (
  SELECT file_path, line_no,
         timezone('UTC', try_strptime(instante, '%Y-%m-%d %H:%M:%S')) AS instante,
         contenedor, metrica, try_cast(valor AS DOUBLE) AS valor
  FROM metric_history WHERE file_path LIKE '%.csv'),
c AS (SELECT * FROM h
      WHERE metrica = 'cpu_usage' AND instante IS NOT NULL AND valor IS NOT NULL
        AND valor <> 'NaN'::DOUBLE AND NOT isinf(valor)),
d AS (SELECT nullif(contenedor, '') AS contenedor, instante,
             arg_max(valor, file_path || '|' || lpad(CAST(line_no AS VARCHAR), 12, '0')) AS valor
      FROM c GROUP BY c.contenedor, instante),
cortes AS (SELECT DISTINCT make_timestamptz((epoch_us(instante) - 1) // 900000000 * 900000000) AS corte FROM d),
ajuste AS (SELECT corte, contenedor, count(*) AS muestras, arg_max(valor, instante) AS ultimo,
                  regr_slope(valor, epoch(instante - corte) / 60.0) AS pendiente,
                  regr_intercept(valor, epoch(instante - corte) / 60.0) AS en_corte
           FROM cortes JOIN d ON d.instante < corte GROUP BY corte, contenedor HAVING count(*) >= 5),
puntos AS (SELECT a.*, h, valor, round(greatest(0, en_corte + pendiente * h), 6) AS prediccion
           FROM ajuste a CROSS JOIN range(1, 16) t(h)
           JOIN d ON d.contenedor IS NOT DISTINCT FROM a.contenedor AND d.instante = corte + to_minutes(CAST(h AS INTEGER)))
SELECT corte, contenedor, muestras, count(*) AS puntos,
       avg(abs(prediccion - valor)) AS error_medio_abs, avg(abs(ultimo - valor)) AS error_ultimo_valor
FROM puntos GROUP BY corte, contenedor, muestras
