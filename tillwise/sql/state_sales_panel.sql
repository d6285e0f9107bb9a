-- uses: load_retail_sales
SELECT month, state,
       sum(category_445_sales) AS category_445_sales,
       sum(category_445_sales) / nullif(max(national_445_total), 0) AS category_445_share,
       sum(category_448_sales) AS category_448_sales,
       sum(category_448_sales) / nullif(max(national_448_total), 0) AS category_448_share,
       max(national_445_total) AS national_445_total,
       max(national_448_total) AS national_448_total,
       count(*) AS n_stores
FROM load_retail_sales
GROUP BY month, state
