WITH t AS (SELECT CAST(floor(epoch(max(received_at))) AS BIGINT) AS as_of FROM metric_samples),
c AS (SELECT DISTINCT CAST(floor(epoch(ts) / 300) AS BIGINT) * 300 AS a FROM metric_samples
      WHERE name IN ('container_memory_usage_bytes', 'container_cpu_usage_seconds_total') AND ts IS NOT NULL),
w AS (SELECT to_timestamp(a) AS window_start, to_timestamp(a + 300) AS window_end,
             'metricas_' || strftime(timezone('UTC', to_timestamp(a)), '%Y%m%dT%H%M%SZ') || '_' ||
             strftime(timezone('UTC', to_timestamp(a + 300)), '%Y%m%dT%H%M%SZ') AS window_name,
             as_of - a - 300 AS cerrada_s FROM c, t WHERE a + 300 <= as_of),
f AS (SELECT DISTINCT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS carpeta, regexp_extract(file_path, '[^/]*$') AS fname
      FROM metric_history WHERE file_path IS NOT NULL)
SELECT carpeta, window_start, window_end, window_name, cerrada_s FROM (SELECT DISTINCT carpeta FROM f) d, w
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.carpeta = d.carpeta AND f.fname = w.window_name || '.csv')
