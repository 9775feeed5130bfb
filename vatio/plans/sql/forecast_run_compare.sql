WITH runs AS (SELECT generado_en, row_number() OVER (ORDER BY generado_en DESC) AS pos
              FROM (SELECT DISTINCT generado_en FROM cpu_forecasts) QUALIFY pos <= 2),
d AS (SELECT DISTINCT * FROM cpu_forecasts),
p AS (SELECT runs.pos, d.contenedor, max(d.pendiente_pct_min) AS slope, avg(d.valor_predicho) AS mean
      FROM d JOIN runs USING (generado_en) GROUP BY runs.pos, d.contenedor)
SELECT b.contenedor, b.slope AS pendiente_anterior, n.slope AS pendiente_actual, n.slope - b.slope AS cambio_pendiente,
       round(b.mean, 3) AS media_anterior, round(n.mean, 3) AS media_actual
FROM p b JOIN p n ON b.contenedor = n.contenedor AND b.pos = 2 AND n.pos = 1
ORDER BY b.contenedor
