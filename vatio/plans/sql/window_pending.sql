WITH c AS (SELECT DISTINCT CAST(floor(epoch(ts) / 300) AS BIGINT) * 300 AS a FROM metric_samples
           WHERE name IN ('container_memory_usage_bytes', 'container_cpu_usage_seconds_total')),
w AS (SELECT to_timestamp(a) AS window_start, to_timestamp(a + 300) AS window_end,
             'metricas_' || strftime(timezone('UTC', to_timestamp(a)), '%Y%m%dT%H%M%SZ') || '_' ||
             strftime(timezone('UTC', to_timestamp(a + 300)), '%Y%m%dT%H%M%SZ') AS window_name FROM c),
s AS (SELECT DISTINCT regexp_extract(file_path, '[^/]*$') AS fname FROM metric_history WHERE file_path LIKE '%.csv')
SELECT * FROM w WHERE window_name || '.csv' NOT IN (SELECT fname FROM s)
