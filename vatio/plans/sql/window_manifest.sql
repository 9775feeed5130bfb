WITH n AS (SELECT *, regexp_extract(file_path, '[^/]*$') AS fname FROM metric_history WHERE file_path LIKE '%.csv'),
m AS (SELECT *, regexp_extract(fname, '^metricas_(\d{8}T\d{6}Z)_(\d{8}T\d{6}Z)\.csv$', 1) AS s,
                regexp_extract(fname, '^metricas_(\d{8}T\d{6}Z)_(\d{8}T\d{6}Z)\.csv$', 2) AS e FROM n)
SELECT file_path,
       timezone('UTC', try_strptime(nullif(any_value(s), ''), '%Y%m%dT%H%M%SZ')) AS window_start,
       timezone('UTC', try_strptime(nullif(any_value(e), ''), '%Y%m%dT%H%M%SZ')) AS window_end,
       count(*) AS filas,
       timezone('UTC', min(try_strptime(instante, '%Y-%m-%d %H:%M:%S'))) AS first_instante,
       timezone('UTC', max(try_strptime(instante, '%Y-%m-%d %H:%M:%S'))) AS last_instante,
       count(DISTINCT contenedor) AS containers
FROM m GROUP BY file_path
