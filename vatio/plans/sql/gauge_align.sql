WITH
s0 AS (SELECT name || '{' || array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || coalesce(e.value, '')), ',') || '}' AS series, name, labels['container_label_com_docker_compose_service'] AS service, ts, value, received_at FROM metric_samples WHERE name = 'container_memory_usage_bytes'),
s AS (SELECT series, any_value(name) AS name, any_value(service) AS service, ts,
             arg_max(value, received_at) AS value FROM s0 GROUP BY series, ts),
ticks AS (SELECT generate_series AS g FROM generate_series(TIMESTAMPTZ '2026-03-02 08:00:00+00', TIMESTAMPTZ '2026-03-02 08:04:59+00', INTERVAL 1 SECOND)),
a AS (SELECT s.series, s.name, s.service, t.g AS instante, arg_max(s.value, s.ts) AS valor
      FROM s JOIN ticks t ON s.ts <= t.g AND s.ts > t.g - INTERVAL 300 SECOND
      GROUP BY s.series, s.name, s.service, t.g)
SELECT series, instante, valor FROM a
