-- uses: stg_census_retail_sales
WITH v AS (
    SELECT month, state, store_id, category_445_sales, category_445_share,
           lag(category_445_sales) OVER w AS prev_month_445_sales,
           category_448_sales, category_448_share,
           lag(category_448_sales) OVER w AS prev_month_448_sales,
           avg(category_445_sales) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_445_3m,
           avg(category_448_sales) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_448_3m
    FROM stg_census_retail_sales
    WHERE data_quality_check = 'Valid'
    WINDOW w AS (PARTITION BY state, store_id ORDER BY month)
)
SELECT month, state, store_id, category_445_sales, category_445_share, prev_month_445_sales,
       category_448_sales, category_448_share, prev_month_448_sales,
       (category_445_sales - prev_month_445_sales) / nullif(prev_month_445_sales, 0) AS mom_growth_445,
       (category_448_sales - prev_month_448_sales) / nullif(prev_month_448_sales, 0) AS mom_growth_448,
       moving_avg_445_3m, moving_avg_448_3m,
       category_445_sales / nullif(moving_avg_445_3m, 0) AS seasonal_index_445,
       category_448_sales / nullif(moving_avg_448_3m, 0) AS seasonal_index_448
FROM v
