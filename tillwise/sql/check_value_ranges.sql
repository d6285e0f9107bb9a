-- uses: stg_fred_economic, stg_weather_stats
SELECT 'stg_fred_economic' AS table_name, 'consumer_confidence' AS column_name, 0.0 AS lo, 150.0 AS hi, count(*) FILTER (WHERE consumer_confidence NOT BETWEEN 0 AND 150) AS failures FROM stg_fred_economic
UNION ALL SELECT 'stg_fred_economic', 'unemployment_rate', 0.0, 100.0, count(*) FILTER (WHERE unemployment_rate NOT BETWEEN 0 AND 100) FROM stg_fred_economic
UNION ALL SELECT 'stg_fred_economic', 'inflation_rate', -2.0, 10.0, count(*) FILTER (WHERE inflation_rate NOT BETWEEN -2 AND 10) FROM stg_fred_economic
UNION ALL SELECT 'stg_fred_economic', 'gdp_growth_rate', -10.0, 10.0, count(*) FILTER (WHERE gdp_growth_rate NOT BETWEEN -10 AND 10) FROM stg_fred_economic
UNION ALL SELECT 'stg_fred_economic', 'federal_funds_rate', 0.0, 20.0, count(*) FILTER (WHERE federal_funds_rate NOT BETWEEN 0 AND 20) FROM stg_fred_economic
UNION ALL SELECT 'stg_fred_economic', 'retail_sales', -20.0, 20.0, count(*) FILTER (WHERE retail_sales NOT BETWEEN -20 AND 20) FROM stg_fred_economic
UNION ALL SELECT 'stg_weather_stats', 'mean_temp', -30.0, 45.0, count(*) FILTER (WHERE mean_temp NOT BETWEEN -30 AND 45) FROM stg_weather_stats
UNION ALL SELECT 'stg_weather_stats', 'mean_pressure', 970.0, 1050.0, count(*) FILTER (WHERE mean_pressure NOT BETWEEN 970 AND 1050) FROM stg_weather_stats
UNION ALL SELECT 'stg_weather_stats', 'mean_humidity', 0.0, 100.0, count(*) FILTER (WHERE mean_humidity NOT BETWEEN 0 AND 100) FROM stg_weather_stats
UNION ALL SELECT 'stg_weather_stats', 'mean_clouds', 0.0, 100.0, count(*) FILTER (WHERE mean_clouds NOT BETWEEN 0 AND 100) FROM stg_weather_stats
UNION ALL SELECT 'stg_weather_stats', 'mean_wind', 0.0, 30.0, count(*) FILTER (WHERE mean_wind NOT BETWEEN 0 AND 30) FROM stg_weather_stats
UNION ALL SELECT 'stg_weather_stats', 'mean_precipitation', 0.0, 500.0, count(*) FILTER (WHERE mean_precipitation NOT BETWEEN 0 AND 500) FROM stg_weather_stats
UNION ALL SELECT 'stg_weather_stats', 'sunshine_hours_total', 0.0, 400.0, count(*) FILTER (WHERE sunshine_hours_total NOT BETWEEN 0 AND 400) FROM stg_weather_stats
