-- uses: load_retail_sales
SELECT * FROM load_retail_sales WHERE month BETWEEN DATE '2020-01-01' AND DATE '2024-12-01'
