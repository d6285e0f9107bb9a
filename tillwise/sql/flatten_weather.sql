-- uses: weather_records
SELECT file_name, landed_at, position, state, month, mean_temp, mean_pressure, mean_humidity,
       mean_wind, mean_precipitation, mean_clouds, sunshine_hours_total
FROM weather_records
