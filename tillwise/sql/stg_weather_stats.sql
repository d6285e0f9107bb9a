-- uses: load_weather_stats
SELECT *,
       CASE WHEN mean_temp < 0 THEN 'Very Cold' WHEN mean_temp < 10 THEN 'Cold'
            WHEN mean_temp < 20 THEN 'Mild' WHEN mean_temp < 30 THEN 'Warm' ELSE 'Hot' END AS temp_category,
       CASE WHEN mean_precipitation = 0 THEN 'None' WHEN mean_precipitation < 50 THEN 'Light'
            WHEN mean_precipitation < 100 THEN 'Moderate' ELSE 'Heavy' END AS precipitation_category
FROM load_weather_stats
