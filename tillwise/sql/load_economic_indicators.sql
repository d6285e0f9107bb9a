-- uses: indicator_records
-- The stored indicator table: per month, the six metrics of the last landed
-- delivery that holds the month, NULLs included.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month
                                 ORDER BY landed_at DESC, file_name DESC, mi DESC) AS rn
    FROM indicator_records
)
SELECT month, consumer_confidence, unemployment_rate, inflation_rate, gdp_growth_rate,
       federal_funds_rate, retail_sales,
       TIMESTAMP '2025-08-05 08:00:00' AS last_updated,
       TIMESTAMP '2025-08-05 08:00:00' AS loaded_at
FROM ranked WHERE rn = 1
