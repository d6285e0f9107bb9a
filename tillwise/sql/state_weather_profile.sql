-- uses: load_weather_stats
SELECT state, month, mean_temp, mean_precipitation FROM load_weather_stats
WHERE state = 'TX' ORDER BY month
