-- uses: stg_fred_economic
SELECT month,
       CASE WHEN consumer_confidence < 100 THEN 'negative' WHEN consumer_confidence > 100 THEN 'positive' END AS confidence_band,
       CASE WHEN unemployment_rate < 5 THEN 'low' WHEN unemployment_rate <= 10 THEN 'moderate'
            WHEN unemployment_rate > 10 THEN 'high' END AS unemployment_band,
       CASE WHEN inflation_rate >= 0 AND inflation_rate < 3 THEN 'low'
            WHEN inflation_rate BETWEEN 3 AND 5 THEN 'moderate' WHEN inflation_rate > 5 THEN 'high' END AS inflation_band,
       CASE WHEN gdp_growth_rate < 0 THEN 'contraction' WHEN gdp_growth_rate <= 2 THEN 'moderate'
            WHEN gdp_growth_rate > 2 THEN 'strong' END AS gdp_band,
       CASE WHEN federal_funds_rate >= 0 AND federal_funds_rate < 2 THEN 'low'
            WHEN federal_funds_rate BETWEEN 2 AND 5 THEN 'moderate' WHEN federal_funds_rate > 5 THEN 'high' END AS fed_funds_band,
       CASE WHEN retail_sales < 0 THEN 'decline' WHEN retail_sales <= 5 THEN 'moderate'
            WHEN retail_sales > 5 THEN 'strong' END AS retail_sales_band
FROM stg_fred_economic
