-- uses: load_retail_sales
SELECT f.forecast_id, f.model_name, f.horizon_months, f.run_at, f.month, f.state, f.store_id,
       s.category_445_sales AS actual_445_sales, f.forecast_445_sales,
       s.category_448_sales AS actual_448_sales, f.forecast_448_sales
FROM forecast_log f
LEFT JOIN load_retail_sales s
       ON s.month = f.month AND s.state = f.state AND s.store_id = f.store_id
