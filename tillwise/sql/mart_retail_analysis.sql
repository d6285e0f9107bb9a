-- uses: int_retail_metrics, stg_fred_economic, stg_weather_stats
SELECT r.month, r.state, r.store_id, r.category_445_sales, r.category_448_sales,
       r.mom_growth_445, r.mom_growth_448, r.seasonal_index_445, r.seasonal_index_448,
       f.consumer_confidence, f.unemployment_rate, f.inflation_rate,
       w.mean_temp, w.mean_precipitation, w.temp_category, w.precipitation_category
FROM int_retail_metrics r
LEFT JOIN stg_fred_economic f ON f.month = r.month
LEFT JOIN stg_weather_stats w
       ON w.state = r.state AND CAST(w.month AS INTEGER) = month(r.month)
