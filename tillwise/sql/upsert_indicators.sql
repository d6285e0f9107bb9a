-- uses: indicator_records
WITH ranked AS (
    SELECT *, landed_at <= TIMESTAMP '2023-01-01 00:00:00' AS early,
           row_number() OVER (PARTITION BY landed_at <= TIMESTAMP '2023-01-01 00:00:00', month
                              ORDER BY landed_at DESC, file_name DESC, mi DESC) AS rn
    FROM indicator_records
),
t AS (SELECT * FROM ranked WHERE early AND rn = 1),
b AS (SELECT * FROM ranked WHERE NOT early AND rn = 1)
SELECT b.month, b.consumer_confidence, b.unemployment_rate, b.inflation_rate, b.gdp_growth_rate,
       b.federal_funds_rate, b.retail_sales, TIMESTAMP '2025-08-05 08:00:00' AS last_updated,
       CASE WHEN t.month IS NULL THEN TIMESTAMP '2025-08-05 08:00:00'
            ELSE TIMESTAMP '2023-01-05 08:00:00' END AS loaded_at
FROM b LEFT JOIN t ON t.month = b.month
UNION ALL
SELECT month, consumer_confidence, unemployment_rate, inflation_rate, gdp_growth_rate,
       federal_funds_rate, retail_sales, TIMESTAMP '2023-01-05 08:00:00',
       TIMESTAMP '2023-01-05 08:00:00'
FROM t WHERE month NOT IN (SELECT month FROM b)
