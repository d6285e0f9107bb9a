WITH n AS (
    SELECT 'sales' AS source, (SELECT max(landed_at) FROM sales_feed) AS newest, 24 AS warn, 48 AS err
    UNION ALL SELECT 'indicators', (SELECT max(landed_at) FROM indicator_feed), 24, 48
    UNION ALL SELECT 'weather', (SELECT max(landed_at) FROM weather_feed), 12, 24
    UNION ALL SELECT 'business_performance', (SELECT max(loaded_at) FROM business_performance), 24, 48
),
a AS (
    SELECT source, newest,
           (epoch_us(TIMESTAMP '2025-08-05 08:00:00') - epoch_us(newest)) / 3600000000.0 AS age_hours,
           warn, err
    FROM n
)
SELECT source, newest, age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > err THEN 'error'
            WHEN age_hours > warn THEN 'warn' ELSE 'pass' END AS status
FROM a
