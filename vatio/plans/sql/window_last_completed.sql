WITH m AS (SELECT CAST(floor(epoch(max(received_at))) AS BIGINT) AS s FROM metric_samples),
e AS (SELECT s - s % 300 AS e FROM m)
SELECT to_timestamp(e - 300) AS window_start, to_timestamp(e) AS window_end,
       'metricas_' || strftime(timezone('UTC', to_timestamp(e - 300)), '%Y%m%dT%H%M%SZ') || '_' ||
       strftime(timezone('UTC', to_timestamp(e)), '%Y%m%dT%H%M%SZ') AS window_name
FROM e
