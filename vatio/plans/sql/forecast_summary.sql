WITH latest AS (SELECT * FROM cpu_forecasts WHERE generado_en = (SELECT max(generado_en) FROM cpu_forecasts))
SELECT contenedor, round(min(valor_predicho), 3) AS cpu_min_predicha, round(avg(valor_predicho), 3) AS cpu_media_predicha,
       round(max(valor_predicho), 3) AS cpu_max_predicha
FROM latest GROUP BY contenedor ORDER BY cpu_max_predicha DESC NULLS LAST, contenedor
