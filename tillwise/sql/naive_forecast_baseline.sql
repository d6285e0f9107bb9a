-- uses: feature_engineering
SELECT month, state, store_id,
       target_445 AS actual_445_sales, coalesce(prev_year_445, moving_avg_3m_445) AS forecast_445_sales,
       target_448 AS actual_448_sales, coalesce(prev_year_448, moving_avg_3m_448) AS forecast_448_sales
FROM feature_engineering
