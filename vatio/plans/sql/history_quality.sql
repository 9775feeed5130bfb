SELECT file_path, count(*) AS lineas,
       count(*) FILTER (WHERE try_strptime(instante, '%Y-%m-%d %H:%M:%S') IS NULL) AS instante_invalido,
       count(*) FILTER (WHERE try_cast(valor AS DOUBLE) IS NULL) AS valor_vacio,
       count(*) FILTER (WHERE (try_cast(valor AS DOUBLE) = 'NaN'::DOUBLE)) AS valor_nan,
       count(*) FILTER (WHERE isinf(try_cast(valor AS DOUBLE))) AS valor_infinito,
       count(*) FILTER (WHERE contenedor = 'desconocido') AS desconocidos
FROM metric_history WHERE file_path LIKE '%.csv' GROUP BY file_path
