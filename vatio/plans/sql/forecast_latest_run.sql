WITH latest AS (SELECT * FROM cpu_forecasts WHERE generado_en = (SELECT max(generado_en) FROM cpu_forecasts))
SELECT * FROM latest
