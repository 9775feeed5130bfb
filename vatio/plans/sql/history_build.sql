WITH
s0 AS (SELECT name || '{' || array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || coalesce(e.value, '')), ',') || '}' AS series, name, labels['container_label_com_docker_compose_service'] AS service, ts, value, received_at FROM metric_samples WHERE name = 'container_memory_usage_bytes' AND regexp_full_match(coalesce(labels['container_label_com_docker_compose_service'], ''), '.+')),
s AS (SELECT series, any_value(name) AS name, any_value(service) AS service, ts,
             arg_max(value, received_at) AS value FROM s0 GROUP BY series, ts),
ticks AS (SELECT generate_series AS g FROM generate_series(TIMESTAMPTZ '2026-03-02 08:00:00+00', TIMESTAMPTZ '2026-03-02 08:04:59+00', INTERVAL 1 SECOND)),
a AS (SELECT s.series, s.name, s.service, t.g AS instante, arg_max(s.value, s.ts) AS valor
      FROM s JOIN ticks t ON s.ts <= t.g AND s.ts > t.g - INTERVAL 300 SECOND
      GROUP BY s.series, s.name, s.service, t.g)
, mem AS (SELECT instante, coalesce(service, 'desconocido') AS contenedor, sum(valor) / 1048576.0 AS valor FROM a GROUP BY ALL),
c_s0 AS (SELECT name || '{' || array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || coalesce(e.value, '')), ',') || '}' AS series, name, labels['container_label_com_docker_compose_service'] AS service, ts, value, received_at FROM metric_samples WHERE (name = 'container_cpu_usage_seconds_total' AND regexp_full_match(coalesce(labels['container_label_com_docker_compose_service'], ''), '.+')) AND lower(CAST(value AS VARCHAR)) <> 'nan'),
c_s1 AS (SELECT series, any_value(name) AS name, any_value(service) AS service, ts,
              arg_max(value, received_at) AS value FROM c_s0 GROUP BY series, ts),
cs AS (SELECT *, lag(value) OVER (PARTITION BY series ORDER BY ts) AS pv, lag(ts) OVER (PARTITION BY series ORDER BY ts) AS pt FROM c_s1),
ctk AS (SELECT 1 AS one),
cw AS (SELECT cs.series, cs.name, cs.service, t.g, count(*) AS n, min(cs.ts) AS tf, max(cs.ts) AS tl,
             arg_min(cs.value, cs.ts) AS vf, arg_max(cs.value, cs.ts) AS vl,
             coalesce(sum(CASE WHEN cs.pt > t.g - INTERVAL 60 SECOND AND cs.value < cs.pv THEN cs.pv END), 0) AS resets
      FROM cs JOIN ticks t ON cs.ts <= t.g AND cs.ts > t.g - INTERVAL 60 SECOND
      GROUP BY cs.series, cs.name, cs.service, t.g HAVING count(*) >= 2),
cx AS (SELECT *, vl - vf + resets AS inc, epoch(tl - tf) AS span, epoch(tl - tf) / (n - 1) AS gap,
             epoch(tf - (g - INTERVAL 60 SECOND)) AS head0, epoch(g - tl) AS tail0 FROM cw),
cy AS (SELECT *, CASE WHEN head0 >= 1.1 * gap THEN gap / 2 ELSE head0 END AS head1,
                CASE WHEN tail0 >= 1.1 * gap THEN gap / 2 ELSE tail0 END AS tail FROM cx),
cz AS (SELECT *, CASE WHEN inc > 0 AND vf >= 0 THEN least(head1, span * vf / inc) ELSE head1 END AS head FROM cy),
cr AS (SELECT series, name, service, g AS instante, inc * (span + head + tail) / span / 60.0 AS rate FROM cz)
, cpu AS (SELECT instante, coalesce(service, 'desconocido') AS contenedor, 100.0 * sum(rate) AS valor FROM cr GROUP BY ALL)
SELECT instante, contenedor, 'memory_usage' AS metrica, valor, 'MiB' AS unidad FROM mem
UNION ALL SELECT instante, contenedor, 'cpu_usage' AS metrica, valor, 'percent' AS unidad FROM cpu
