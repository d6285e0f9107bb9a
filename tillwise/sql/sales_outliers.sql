-- uses: int_inventory_metrics
WITH u AS (
    SELECT month, state, store_id, '445' AS category_code, category_445_sales AS sales,
           avg_monthly_445_sales AS trailing_mean, std_monthly_445_sales AS trailing_std
    FROM int_inventory_metrics
    UNION ALL
    SELECT month, state, store_id, '448', category_448_sales, avg_monthly_448_sales, std_monthly_448_sales
    FROM int_inventory_metrics
)
SELECT *, (sales - trailing_mean) / trailing_std AS z FROM u
WHERE trailing_std > 0 AND abs(sales - trailing_mean) > 3 * trailing_std
