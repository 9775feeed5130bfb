SELECT CAST(sum(generacion) AS DECIMAL(20,3)) AS total_generacion FROM energy_readings
