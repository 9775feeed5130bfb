WITH latest AS (SELECT * FROM cpu_forecasts WHERE generado_en = (SELECT max(generado_en) FROM cpu_forecasts))
SELECT instante_prediccion, contenedor, round(valor_predicho, 3) AS cpu_predicha_percent
FROM latest ORDER BY instante_prediccion, contenedor
