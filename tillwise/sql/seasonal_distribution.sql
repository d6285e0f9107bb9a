-- uses: mart_retail_analysis
WITH u AS (
    SELECT month, '445' AS category_code, category_445_sales AS sales FROM mart_retail_analysis
    UNION ALL SELECT month, '448', category_448_sales FROM mart_retail_analysis
),
s AS (
    SELECT category_code,
           CASE WHEN month(month) IN (12, 1, 2) THEN 'winter' WHEN month(month) IN (3, 4, 5) THEN 'spring'
                WHEN month(month) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
           sales
    FROM u WHERE sales IS NOT NULL
)
SELECT category_code, season, count(*) AS n, min(sales) AS min_sales,
       quantile_cont(sales, 0.25) AS p25, quantile_cont(sales, 0.5) AS median,
       quantile_cont(sales, 0.75) AS p75, max(sales) AS max_sales
FROM s GROUP BY 1, 2
