-- uses: mart_retail_analysis, stg_fred_economic
SELECT m.month, m.state, m.store_id, m.category_445_sales, m.category_448_sales,
       f.consumer_confidence, f.unemployment_rate, f.inflation_rate
FROM mart_retail_analysis m
JOIN stg_fred_economic f ON f.month = m.month
