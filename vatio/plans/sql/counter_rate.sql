WITH
s0 AS (SELECT name || '{' || array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || coalesce(e.value, '')), ',') || '}' AS series, name, labels['container_label_com_docker_compose_service'] AS service, ts, value, received_at FROM metric_samples WHERE (name = 'container_cpu_usage_seconds_total') AND lower(CAST(value AS VARCHAR)) <> 'nan'),
s1 AS (SELECT series, any_value(name) AS name, any_value(service) AS service, ts,
              arg_max(value, received_at) AS value FROM s0 GROUP BY series, ts),
s AS (SELECT *, lag(value) OVER (PARTITION BY series ORDER BY ts) AS pv, lag(ts) OVER (PARTITION BY series ORDER BY ts) AS pt FROM s1),
ticks AS (SELECT generate_series AS g FROM generate_series(TIMESTAMPTZ '2026-03-02 08:00:00+00', TIMESTAMPTZ '2026-03-02 08:04:59+00', INTERVAL 1 SECOND)),
w AS (SELECT s.series, s.name, s.service, t.g, count(*) AS n, min(s.ts) AS tf, max(s.ts) AS tl,
             arg_min(s.value, s.ts) AS vf, arg_max(s.value, s.ts) AS vl,
             coalesce(sum(CASE WHEN s.pt > t.g - INTERVAL 60 SECOND AND s.value < s.pv THEN s.pv END), 0) AS resets
      FROM s JOIN ticks t ON s.ts <= t.g AND s.ts > t.g - INTERVAL 60 SECOND
      GROUP BY s.series, s.name, s.service, t.g HAVING count(*) >= 2),
x AS (SELECT *, vl - vf + resets AS inc, epoch(tl - tf) AS span, epoch(tl - tf) / (n - 1) AS gap,
             epoch(tf - (g - INTERVAL 60 SECOND)) AS head0, epoch(g - tl) AS tail0 FROM w),
y AS (SELECT *, CASE WHEN head0 >= 1.1 * gap THEN gap / 2 ELSE head0 END AS head1,
                CASE WHEN tail0 >= 1.1 * gap THEN gap / 2 ELSE tail0 END AS tail FROM x),
z AS (SELECT *, CASE WHEN inc > 0 AND vf >= 0 THEN least(head1, span * vf / inc) ELSE head1 END AS head FROM y),
r AS (SELECT series, name, service, g AS instante, inc * (span + head + tail) / span / 60.0 AS rate FROM z)
SELECT series, instante, rate FROM r
