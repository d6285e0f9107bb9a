-- uses: state_sales_panel
WITH r AS (
    SELECT p.month, c.region, sum(p.category_445_sales) AS category_445_sales,
           sum(p.category_448_sales) AS category_448_sales, sum(p.n_stores) AS n_stores
    FROM state_sales_panel p JOIN state_codes c ON c.state = p.state
    GROUP BY p.month, c.region
)
SELECT month, region, category_445_sales, category_448_sales, n_stores,
       (category_445_sales - lag(category_445_sales) OVER w) / nullif(lag(category_445_sales) OVER w, 0) AS mom_growth_445,
       (category_448_sales - lag(category_448_sales) OVER w) / nullif(lag(category_448_sales) OVER w, 0) AS mom_growth_448
FROM r
WINDOW w AS (PARTITION BY region ORDER BY month)
