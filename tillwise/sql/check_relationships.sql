-- uses: load_retail_sales, load_weather_stats
SELECT 'sales_state' AS relation,
       (SELECT count(DISTINCT state) FROM load_retail_sales WHERE state NOT IN (SELECT state FROM state_codes)) AS orphans
UNION ALL SELECT 'weather_state',
       (SELECT count(DISTINCT state) FROM load_weather_stats WHERE state NOT IN (SELECT state FROM state_codes))
UNION ALL SELECT 'operations_state',
       (SELECT count(DISTINCT upper(trim(state))) FROM business_performance
        WHERE upper(trim(state)) NOT IN (SELECT state FROM state_codes))
UNION ALL SELECT 'operations_sales',
       (SELECT count(*) FROM (SELECT DISTINCT month, store_id FROM business_performance) o
        WHERE NOT EXISTS (SELECT 1 FROM load_retail_sales s WHERE s.month = o.month AND s.store_id = o.store_id))
UNION ALL SELECT 'forecast_sales',
       (SELECT count(*) FROM (SELECT DISTINCT month, store_id FROM forecast_log) f
        WHERE NOT EXISTS (SELECT 1 FROM load_retail_sales s WHERE s.month = f.month AND s.store_id = f.store_id))
UNION ALL SELECT 'sales_weather',
       (SELECT count(*) FROM (SELECT DISTINCT state, month(month) AS m FROM load_retail_sales) s
        WHERE NOT EXISTS (SELECT 1 FROM load_weather_stats w
                          WHERE w.state = s.state AND CAST(w.month AS INTEGER) = s.m))
