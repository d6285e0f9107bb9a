-- uses: stg_census_retail_sales
WITH v AS (
    SELECT month, state, store_id,
           category_445_sales,
           avg(category_445_sales) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS avg_monthly_445_sales,
           stddev_samp(category_445_sales) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS std_monthly_445_sales,
           category_448_sales,
           avg(category_448_sales) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS avg_monthly_448_sales,
           stddev_samp(category_448_sales) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS std_monthly_448_sales
    FROM stg_census_retail_sales
    WINDOW w AS (PARTITION BY state, store_id ORDER BY month)
)
SELECT *, 1.96 * std_monthly_445_sales AS safety_stock_445,
       1.96 * std_monthly_448_sales AS safety_stock_448
FROM v
