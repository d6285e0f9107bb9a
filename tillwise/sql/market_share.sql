-- uses: state_sales_panel
SELECT month, state, category_445_share AS share_445, category_448_share AS share_448,
       category_445_share - lag(category_445_share) OVER (PARTITION BY state ORDER BY month) AS share_change_445,
       category_448_share - lag(category_448_share) OVER (PARTITION BY state ORDER BY month) AS share_change_448
FROM state_sales_panel
