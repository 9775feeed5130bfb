WITH s0 AS (SELECT name || '{' || array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || coalesce(e.value, '')), ',') || '}' AS series,
                   coalesce(labels['container_label_com_docker_compose_service'], 'desconocido') AS contenedor, ts, value, received_at
            FROM metric_samples WHERE name = 'container_cpu_usage_seconds_total' AND lower(CAST(value AS VARCHAR)) <> 'nan'),
s AS (SELECT * FROM s0 QUALIFY row_number() OVER (PARTITION BY series, ts ORDER BY received_at DESC NULLS LAST, value DESC) = 1),
l AS (SELECT *, lag(value) OVER (PARTITION BY series ORDER BY ts) AS valor_perdido FROM s)
SELECT contenedor, series, ts AS instante, valor_perdido FROM l WHERE value < valor_perdido
