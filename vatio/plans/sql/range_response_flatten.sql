WITH r AS (SELECT reply_id, metrica, unidad,
                  try(json_extract_string(body, '$.status')) AS status,
                  try(CAST(json_extract(body, '$.data.result') AS JSON[])) AS result
           FROM range_replies),
s AS (SELECT reply_id, metrica, unidad, unnest(result) AS series FROM r WHERE status = 'success'),
p AS (SELECT reply_id, metrica, unidad, CAST(json_extract(series, '$.metric') AS MAP(VARCHAR, VARCHAR)) AS metric,
             unnest(CAST(json_extract(series, '$.values') AS JSON[])) AS point FROM s)
SELECT reply_id,
       to_timestamp(CAST(trunc(CAST(json_extract_string(point, '$[0]') AS DOUBLE)) AS BIGINT)) AS instante,
       coalesce(metric['container_label_com_docker_compose_service'], 'desconocido') AS contenedor,
       metrica, try_cast(json_extract_string(point, '$[1]') AS DOUBLE) AS valor, unidad
FROM p
