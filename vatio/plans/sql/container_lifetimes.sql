WITH s0 AS (SELECT name || '{' || array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || coalesce(e.value, '')), ',') || '}' AS series,
                   coalesce(labels['container_label_com_docker_compose_service'], 'desconocido') AS contenedor, labels['instance'] AS i, labels['name'] AS n, ts, value, received_at
            FROM metric_samples WHERE name = 'container_cpu_usage_seconds_total' AND lower(CAST(value AS VARCHAR)) <> 'nan'),
s AS (SELECT * FROM s0 QUALIFY row_number() OVER (PARTITION BY series, ts ORDER BY received_at DESC NULLS LAST, value DESC) = 1),
r AS (SELECT *, coalesce(value < lag(value) OVER (PARTITION BY series ORDER BY ts), false) AS reset FROM s),
v AS (SELECT *, 1 + sum(CAST(reset AS INTEGER)) OVER (PARTITION BY series ORDER BY ts) AS vida FROM r),
l AS (SELECT contenedor, series, i, n, CAST(vida AS BIGINT) AS vida, min(ts) AS inicio, max(ts) AS fin, arg_max(value, ts) - CASE WHEN vida > 1 THEN 0 ELSE arg_min(value, ts) END AS cpu_segundos
      FROM v GROUP BY contenedor, series, i, n, vida),
x AS (SELECT *, lead(inicio) OVER (PARTITION BY series ORDER BY vida) AS hasta FROM l),
m AS (SELECT labels['instance'] AS i, labels['name'] AS n, ts, value FROM metric_samples WHERE name = 'container_memory_usage_bytes' AND lower(CAST(value AS VARCHAR)) <> 'nan')
SELECT contenedor, series, vida, inicio, fin, hasta IS NOT NULL AS reiniciado, cpu_segundos, max(m.value) / 1048576 AS memoria_max_mib,
       max({'t': m.ts, 'v': m.value}).v / 1048576 AS memoria_final_mib
FROM x LEFT JOIN m ON m.i IS NOT DISTINCT FROM x.i AND m.n IS NOT DISTINCT FROM x.n AND m.ts >= inicio AND (hasta IS NULL OR m.ts < hasta)
GROUP BY contenedor, series, vida, inicio, fin, hasta, cpu_segundos
