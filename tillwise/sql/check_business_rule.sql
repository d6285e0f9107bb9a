-- uses: load_retail_sales
SELECT 'sales_within_national_445' AS rule,
       (SELECT count(*) FROM load_retail_sales WHERE category_445_sales > national_445_total) AS failures
UNION ALL SELECT 'sales_within_national_448',
       (SELECT count(*) FROM load_retail_sales WHERE category_448_sales > national_448_total)
UNION ALL SELECT 'carrying_cost_sum',
       (SELECT count(*) FROM business_performance
        WHERE abs(total_carrying_cost - (storage_cost + insurance_cost + obsolescence_cost)) > 0.011)
UNION ALL SELECT 'decision_order',
       (SELECT count(*) FROM business_performance WHERE decision_made_time < decision_request_time)
UNION ALL SELECT 'lost_sales_need_stockout',
       (SELECT count(*) FROM business_performance
        WHERE NOT (lost_sales_value = 0 OR stockout_events > 0))
