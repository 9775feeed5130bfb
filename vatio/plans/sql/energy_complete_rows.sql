SELECT fecha, consumo, generacion, hora_dia, idexcel FROM energy_readings
WHERE consumo IS NOT NULL AND generacion IS NOT NULL
