WITH h AS (SELECT timezone('UTC', try_strptime(instante, '%Y-%m-%d %H:%M:%S')) AS instante, coalesce(contenedor, '') AS c, try_cast(valor AS DOUBLE) AS valor, file_path, line_no,
                  CASE WHEN contains(file_path, '/') THEN regexp_extract(file_path, '^(.*)/[^/]*$', 1) ELSE '' END AS carpeta
           FROM metric_history WHERE file_path LIKE '%.csv' AND metrica = 'cpu_usage'),
s AS (SELECT * FROM h WHERE instante IS NOT NULL AND isfinite(valor) AND lower(CAST(valor AS VARCHAR)) <> 'nan'
      QUALIFY row_number() OVER (PARTITION BY carpeta, instante, c ORDER BY file_path DESC, line_no DESC) = 1),
m AS (SELECT carpeta, c, CAST(epoch(date_trunc('minute', instante)) / 60 AS BIGINT) AS m, avg(valor) AS x FROM s GROUP BY ALL)
SELECT a.carpeta, nullif(a.c, '') AS contenedor, nullif(b.c, '') AS seguidor, CAST(b.m - a.m AS INTEGER) AS desfase_min, count(*) AS minutos, corr(a.x, b.x) AS correlacion
FROM m a JOIN m b ON a.carpeta = b.carpeta AND a.c <> b.c AND b.m BETWEEN a.m AND a.m + 5
GROUP BY a.carpeta, a.c, b.c, b.m - a.m
HAVING count(*) >= 5 AND max(a.x) - min(a.x) > 0.000001 AND max(b.x) - min(b.x) > 0.000001
