-- uses: load_retail_sales
SELECT *,
       CASE WHEN category_445_sales < 0 OR category_448_sales < 0 THEN 'Invalid negative sales'
            WHEN category_445_share > 1 OR category_448_share > 1 THEN 'Invalid share > 1'
            ELSE 'Valid' END AS data_quality_check
FROM load_retail_sales
