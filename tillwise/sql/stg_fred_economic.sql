-- uses: load_economic_indicators
SELECT month,
       coalesce(consumer_confidence, lag(consumer_confidence) OVER (ORDER BY month)) AS consumer_confidence,
       coalesce(unemployment_rate, lag(unemployment_rate) OVER (ORDER BY month)) AS unemployment_rate,
       inflation_rate, gdp_growth_rate, federal_funds_rate, retail_sales, last_updated, loaded_at
FROM load_economic_indicators
