WITH s0 AS (SELECT name, labels, coalesce(labels['container_label_com_docker_compose_service'], 'desconocido') AS contenedor, epoch_us(ts) AS t, value, received_at,
                   name || '{' || array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || coalesce(e.value, '')), ',') || '}' AS series
            FROM metric_samples WHERE name <> 'container_fs_usage_bytes' AND lower(CAST(value AS VARCHAR)) <> 'nan'),
s AS (SELECT * FROM s0 QUALIFY row_number() OVER (PARTITION BY series, t ORDER BY received_at DESC NULLS LAST, value DESC) = 1),
p AS (SELECT name, contenedor, lag(t) OVER w AS t1, t AS t2, lag(value) OVER w AS v1, value AS v2 FROM s WINDOW w AS (PARTITION BY series ORDER BY t)),
a AS (SELECT *, CASE WHEN name = 'container_memory_usage_bytes' THEN v1 / 1048576 * (t2 - t1) / 3600e6 WHEN v2 < v1 THEN v2 ELSE v2 - v1 END AS amount
      FROM p WHERE t1 IS NOT NULL AND (name <> 'container_memory_usage_bytes' OR t2 - t1 <= 300e6)),
h AS (SELECT unnest(generate_series((SELECT min(t1) // 3600000000 FROM a), (SELECT max(t2) // 3600000000 FROM a))) * 3600000000 AS h),
r AS (SELECT name, contenedor, h, amount * (least(t2, h + 3600000000) - greatest(t1, h)) / (t2 - t1) AS part FROM a JOIN h ON t1 < h + 3600000000 AND t2 > h)
SELECT contenedor, make_timestamptz(h) AS hora, coalesce(sum(part) FILTER (name = 'container_cpu_usage_seconds_total'), 0) AS cpu_segundos,
       coalesce(sum(part) FILTER (name = 'container_memory_usage_bytes'), 0) AS memoria_mib_h,
       coalesce(sum(part) FILTER (name = 'container_network_receive_bytes_total'), 0) AS bytes_recibidos,
       coalesce(sum(part) FILTER (name = 'container_network_transmit_bytes_total'), 0) AS bytes_enviados
FROM r GROUP BY contenedor, h
