-- uses: int_inventory_metrics
SELECT month, state, store_id,
       avg(CASE WHEN avg_monthly_445_sales + safety_stock_445 IS NOT NULL
                THEN CASE WHEN category_445_sales > avg_monthly_445_sales + safety_stock_445 THEN 1.0 ELSE 0.0 END END)
           OVER w AS stockout_risk_445,
       avg(CASE WHEN avg_monthly_448_sales + safety_stock_448 IS NOT NULL
                THEN CASE WHEN category_448_sales > avg_monthly_448_sales + safety_stock_448 THEN 1.0 ELSE 0.0 END END)
           OVER w AS stockout_risk_448
FROM int_inventory_metrics
WINDOW w AS (PARTITION BY state, store_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
