WITH h AS (
  SELECT file_path, line_no,
         timezone('UTC', try_strptime(instante, '%Y-%m-%d %H:%M:%S')) AS instante,
         coalesce(nullif(contenedor, ''), '') AS contenedor, coalesce(nullif(metrica, ''), '') AS metrica,
         CAST(try_cast(valor AS DOUBLE) AS VARCHAR) AS valor, nullif(unidad, '') AS unidad,
         CASE WHEN contains(file_path, '/') THEN regexp_extract(file_path, '^(.*)/[^/]*$', 1) ELSE '' END AS carpeta,
         regexp_extract(file_path, '(^|/)metricas_(\d{8}T\d{6}Z)_(\d{8}T\d{6}Z)\.csv$', 2) AS a,
         regexp_extract(file_path, '(^|/)metricas_(\d{8}T\d{6}Z)_(\d{8}T\d{6}Z)\.csv$', 3) AS b
  FROM metric_history WHERE file_path LIKE '%.csv'),
t AS (SELECT *, coalesce(epoch(try_strptime(b, '%Y%m%dT%H%M%SZ')) - epoch(try_strptime(a, '%Y%m%dT%H%M%SZ')) = 300
                         AND epoch(try_strptime(a, '%Y%m%dT%H%M%SZ')) % 300 = 0, false) AS regular
      FROM h WHERE instante IS NOT NULL),
u AS (SELECT carpeta, instante, contenedor, metrica, regular, valor, unidad FROM t
      QUALIFY row_number() OVER (PARTITION BY carpeta, instante, contenedor, metrica, regular
                                 ORDER BY file_path DESC, line_no DESC) = 1),
j AS (SELECT coalesce(s.carpeta, n.carpeta) AS carpeta, date_trunc('hour', coalesce(s.instante, n.instante)) AS hora,
             s.carpeta IS NOT NULL AS estaba, n.carpeta IS NOT NULL AS llega,
             s.valor IS DISTINCT FROM n.valor OR s.unidad IS DISTINCT FROM n.unidad AS difiere
      FROM (SELECT * FROM u WHERE regular) s FULL JOIN (SELECT * FROM u WHERE NOT regular) n
        ON s.carpeta = n.carpeta AND s.instante = n.instante AND s.contenedor = n.contenedor AND s.metrica = n.metrica)
SELECT carpeta, hora, count(*) FILTER (estaba) AS filas_antes, count(*) FILTER (llega AND NOT estaba) AS filas_nuevas,
       count(*) FILTER (llega AND estaba AND difiere) AS filas_cambiadas, count(*) AS filas_despues
FROM j GROUP BY carpeta, hora HAVING count(*) FILTER (llega) > 0
