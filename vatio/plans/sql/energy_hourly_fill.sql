WITH k AS (SELECT * FROM energy_readings WHERE fecha IS NOT NULL AND idexcel IS NOT NULL
           QUALIFY consumo IS NULL OR generacion IS NULL OR id = min(id) OVER (PARTITION BY fecha, consumo, generacion, idexcel)),
m AS (SELECT idexcel, date_trunc('hour', fecha) AS hora, avg(CAST(consumo AS DOUBLE)) AS consumo, avg(CAST(generacion AS DOUBLE)) AS generacion FROM k GROUP BY ALL),
g AS (SELECT idexcel, unnest(generate_series(min(hora), max(hora), INTERVAL 1 HOUR)) AS hora FROM m GROUP BY idexcel),
v AS (SELECT idexcel, hora, medida, valor FROM (SELECT idexcel, hora, consumo, generacion FROM m) UNPIVOT (valor FOR medida IN (consumo, generacion))),
e AS (SELECT g.idexcel, g.hora, t.medida,
             (SELECT valor FROM v WHERE v.idexcel = g.idexcel AND v.medida = t.medida AND v.hora = g.hora) AS own,
             (SELECT max(v.hora) FROM v WHERE v.idexcel = g.idexcel AND v.medida = t.medida AND hour(v.hora) = hour(g.hora) AND v.hora < g.hora) AS h1,
             (SELECT min(v.hora) FROM v WHERE v.idexcel = g.idexcel AND v.medida = t.medida AND hour(v.hora) = hour(g.hora) AND v.hora > g.hora) AS h2
      FROM g, (VALUES ('consumo'), ('generacion')) t(medida)),
f AS (SELECT e.idexcel, e.hora, e.medida, own IS NULL AS guessed, date_diff('day', h1, e.hora) AS p, date_diff('day', e.hora, h2) AS q,
             coalesce(own, (a.valor * q + b.valor * p) / (p + q), a.valor, b.valor) AS valor
      FROM e LEFT JOIN v a ON a.idexcel = e.idexcel AND a.medida = e.medida AND a.hora = h1
             LEFT JOIN v b ON b.idexcel = e.idexcel AND b.medida = e.medida AND b.hora = h2)
SELECT idexcel, hora, max(valor) FILTER (medida = 'consumo') AS consumo, max(valor) FILTER (medida = 'generacion') AS generacion,
       bool_or(guessed) FILTER (medida = 'consumo') AS consumo_estimado, bool_or(guessed) FILTER (medida = 'generacion') AS generacion_estimada
FROM f GROUP BY idexcel, hora
