-- uses: sales_entries
SELECT file_name, landed_at, store_id, month_key, state_key, month, state,
       category_445_sales, category_445_share, category_448_sales, category_448_share,
       national_445_total, national_448_total, last_updated
FROM sales_entries
