SELECT consumo, fecha, generacion, hora_dia, id, idexcel FROM energy_readings
WHERE fecha BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-12-31 23:59:59+00'
ORDER BY fecha, id
