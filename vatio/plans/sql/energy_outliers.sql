WITH k AS (SELECT * REPLACE (CAST(hour(fecha) AS INTEGER) AS hora_dia) FROM energy_readings WHERE fecha IS NOT NULL AND idexcel IS NOT NULL
           QUALIFY consumo IS NULL OR generacion IS NULL OR id = min(id) OVER (PARTITION BY fecha, consumo, generacion, idexcel)),
v AS (SELECT id, idexcel, hora_dia, medida, valor, CAST(valor * 1000 AS BIGINT) AS n FROM k UNPIVOT (valor FOR medida IN (consumo, generacion))),
m AS (SELECT *, quantile_cont(n, 0.5) OVER g AS m, count(*) OVER g AS c FROM v WINDOW g AS (PARTITION BY idexcel, hora_dia, medida)),
d AS (SELECT *, quantile_cont(abs(n - m), 0.5) OVER (PARTITION BY idexcel, hora_dia, medida) AS d FROM m WHERE c >= 20)
SELECT id, idexcel, hora_dia, medida, valor, m / 1000 AS mediana, d / 1000 AS desviacion FROM d WHERE abs(n - m) > 5 * d
