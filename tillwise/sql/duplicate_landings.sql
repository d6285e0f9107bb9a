WITH f AS (
    SELECT 'sales' AS feed, file_name, landed_at, body FROM sales_feed
    UNION ALL SELECT 'indicators', file_name, landed_at, body FROM indicator_feed
    UNION ALL SELECT 'weather', file_name, landed_at, body FROM weather_feed
)
SELECT feed, file_name, count(*) AS copies, count(DISTINCT landed_at) AS landings,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       (count(*) FILTER (WHERE body IS NULL) = count(*))
       OR (count(*) FILTER (WHERE body IS NULL) = 0 AND count(DISTINCT body) = 1) AS same_body
FROM f GROUP BY feed, file_name HAVING count(*) > 1
