-- uses: monthly_weather_rollup
SELECT state, lpad(CAST(month(month) AS VARCHAR), 2, '0') AS month,
       avg(mean_temp) AS mean_temp, avg(mean_pressure) AS mean_pressure,
       avg(mean_humidity) AS mean_humidity, avg(mean_wind) AS mean_wind,
       avg(mean_precipitation) AS mean_precipitation, avg(mean_clouds) AS mean_clouds,
       avg(sunshine_hours_total) AS sunshine_hours_total, count(*) AS n_years
FROM monthly_weather_rollup
GROUP BY 1, 2
