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
f AS (SELECT contenedor, instante, valor, min(instante) OVER (PARTITION BY contenedor) AS primer FROM d),
fit AS (SELECT contenedor, count(*) AS muestras, min(instante) AS primer_instante, max(instante) AS ultimo_instante,
               regr_slope(valor, epoch(instante - primer) / 60.0) AS pendiente,
               regr_intercept(valor, epoch(instante - primer) / 60.0) AS intercepto
        FROM f GROUP BY contenedor),
p AS (SELECT fit.*, greatest(ultimo_instante, TIMESTAMPTZ '2026-03-02 10:00:00+00') AS t0 FROM fit WHERE muestras >= 5),
s AS (SELECT p.*, h, t0 + h * INTERVAL 60 SECOND AS t_at FROM p, generate_series(1, 15) g(h))
SELECT TIMESTAMPTZ '2026-03-02 10:00:00+00' AS generado_en, t_at AS instante_prediccion, contenedor,
       'cpu_usage' AS metrica,
       round(greatest(0.0, intercepto + pendiente * (epoch(t_at - primer_instante) / 60.0)), 6) AS valor_predicho,
       'percent' AS unidad, 'regresion_lineal_r' AS modelo, round(pendiente, 8) AS pendiente_pct_min
FROM s
