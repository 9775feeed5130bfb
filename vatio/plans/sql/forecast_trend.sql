WITH latest AS (SELECT * FROM cpu_forecasts WHERE generado_en = (SELECT max(generado_en) FROM cpu_forecasts))
SELECT contenedor, round(max(pendiente_pct_min), 5) AS variacion_cpu_por_minuto,
       CASE WHEN max(pendiente_pct_min) > 0.01 THEN 'tendencia_ascendente'
            WHEN max(pendiente_pct_min) < -0.01 THEN 'tendencia_descendente' ELSE 'tendencia_estable' END AS tendencia_futura
FROM latest GROUP BY contenedor ORDER BY variacion_cpu_por_minuto DESC NULLS LAST, contenedor
