SELECT generado_en, modelo, count(DISTINCT contenedor) AS contenedores, count(*) AS filas,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cpu_forecasts x
                   WHERE x.generado_en = f.generado_en AND x.modelo IS NOT DISTINCT FROM f.modelo)) AS filas_repetidas,
       min(instante_prediccion) AS primer_instante, max(instante_prediccion) AS ultimo_instante
FROM cpu_forecasts f GROUP BY generado_en, modelo ORDER BY generado_en, modelo
