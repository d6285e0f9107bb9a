-- uses: clean_weather_observations
SELECT state, CAST(date_trunc('month', observed_at) AS DATE) AS month,
       avg(temp_c) AS mean_temp, avg(pressure_hpa) AS mean_pressure,
       avg(humidity_pct) AS mean_humidity, avg(wind_ms) AS mean_wind,
       avg(precipitation_mm) AS mean_precipitation, avg(clouds_pct) AS mean_clouds,
       sum(sunshine_hours) AS sunshine_hours_total,
       count(*) AS n_readings, count(DISTINCT station_id) AS n_stations
FROM clean_weather_observations
GROUP BY 1, 2
