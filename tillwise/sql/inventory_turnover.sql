-- uses: load_business_performance, load_retail_sales
SELECT o.month, o.state, o.store_id, o.category_code,
       CASE o.category_code WHEN '445' THEN s.category_445_sales ELSE s.category_448_sales END AS sales,
       o.inventory_value,
       CASE o.category_code WHEN '445' THEN s.category_445_sales ELSE s.category_448_sales END
           / nullif(o.inventory_value, 0) AS turnover
FROM load_business_performance o
JOIN load_retail_sales s ON s.month = o.month AND s.state = o.state AND s.store_id = o.store_id
