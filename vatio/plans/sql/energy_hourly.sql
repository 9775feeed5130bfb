SELECT hora_dia, CAST(avg(CAST(consumo AS DECIMAL(38,10))) AS DECIMAL(14,7)) AS consumo_medio,
       CAST(avg(CAST(generacion AS DECIMAL(38,10))) AS DECIMAL(14,7)) AS generacion_media
FROM energy_readings GROUP BY hora_dia ORDER BY hora_dia NULLS LAST
