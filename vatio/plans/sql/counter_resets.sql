WITH s0 AS (SELECT name || '{' || array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || coalesce(e.value, '')), ',') || '}' AS series, ts, value, received_at FROM metric_samples
            WHERE name LIKE '%\_total' ESCAPE '\' AND lower(CAST(value AS VARCHAR)) <> 'nan'),
s AS (SELECT series, ts, arg_max(value, received_at) AS value FROM s0 GROUP BY series, ts),
l AS (SELECT *, lag(value) OVER (PARTITION BY series ORDER BY ts) AS pv FROM s)
SELECT series, count(*) AS samples, count(*) FILTER (WHERE value < pv) AS resets, min(ts) AS first_ts, max(ts) AS last_ts
FROM l GROUP BY series
