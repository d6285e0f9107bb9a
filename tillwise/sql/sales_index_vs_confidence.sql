-- uses: mart_retail_analysis
WITH m AS (
    SELECT month, sum(category_445_sales) AS total_445_sales, sum(category_448_sales) AS total_448_sales,
           max(consumer_confidence) AS consumer_confidence, max(unemployment_rate) AS unemployment_rate
    FROM mart_retail_analysis GROUP BY month
),
b AS (SELECT * FROM m ORDER BY month LIMIT 1)
SELECT m.month, m.total_445_sales, m.total_448_sales,
       100 * m.total_445_sales / nullif(b.total_445_sales, 0) AS sales_index_445,
       100 * m.total_448_sales / nullif(b.total_448_sales, 0) AS sales_index_448,
       m.consumer_confidence, m.unemployment_rate
FROM m, b
