SELECT (SELECT count(*) FROM energy_readings) AS total_registres,
       (SELECT count(*) FROM metric_history WHERE file_path LIKE '%.csv') AS total_metricas,
       (SELECT count(*) FROM cpu_forecasts) AS total_predicciones
