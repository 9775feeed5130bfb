WITH n AS (SELECT *, regexp_extract(file_path, '[^/]*$') AS fname FROM metric_history),
m AS (SELECT *, try_strptime(nullif(regexp_extract(fname, '^metricas_(\d{8}T\d{6}Z)_(\d{8}T\d{6}Z)\.csv$', 1), ''), '%Y%m%dT%H%M%SZ') AS s,
                try_strptime(nullif(regexp_extract(fname, '^metricas_(\d{8}T\d{6}Z)_(\d{8}T\d{6}Z)\.csv$', 2), ''), '%Y%m%dT%H%M%SZ') AS e FROM n),
r AS (SELECT * FROM m WHERE s IS NOT NULL AND epoch(e) - epoch(s) = 300 AND CAST(epoch(s) AS BIGINT) % 300 = 0)
SELECT file_path, count(*) AS filas, count(DISTINCT contenedor) AS contenedores, count(DISTINCT metrica) AS metricas,
       count(DISTINCT contenedor) * count(DISTINCT metrica) * 300 AS esperadas,
       count(*) = count(DISTINCT contenedor) * count(DISTINCT metrica) * 300 AS completa
FROM r GROUP BY file_path
