-- uses: load_retail_sales, load_economic_indicators, load_weather_stats
SELECT 'load_retail_sales' AS table_name, 'month,state,store_id' AS key_columns,
       (SELECT count(*) FROM (SELECT 1 FROM load_retail_sales GROUP BY month, state, store_id HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'load_economic_indicators', 'month',
       (SELECT count(*) FROM (SELECT 1 FROM load_economic_indicators GROUP BY month HAVING count(*) > 1))
UNION ALL SELECT 'load_weather_stats', 'state,month',
       (SELECT count(*) FROM (SELECT 1 FROM load_weather_stats GROUP BY state, month HAVING count(*) > 1))
UNION ALL SELECT 'business_performance', 'month,store_id,category_code',
       (SELECT count(*) FROM (SELECT 1 FROM business_performance
                              GROUP BY month, store_id, trim(category_code) HAVING count(*) > 1))
UNION ALL SELECT 'weather_observations', 'station_id,observed_at',
       (SELECT count(*) FROM (SELECT 1 FROM weather_observations
                              GROUP BY station_id, observed_at HAVING count(*) > 1))
