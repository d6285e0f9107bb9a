-- uses: sales_entries
-- The stored sales table: accepted records, the last landed one kept per
-- (month, state, store_id).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month, state, store_id
                                 ORDER BY landed_at DESC, file_name DESC, mi DESC, si DESC) AS rn
    FROM sales_entries WHERE reject IS NULL
)
SELECT month, state, store_id, category_445_sales, category_445_share, category_448_sales,
       category_448_share, national_445_total, national_448_total, last_updated,
       TIMESTAMP '2025-08-05 08:00:00' AS loaded_at
FROM ranked WHERE rn = 1
