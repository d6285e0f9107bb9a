-- uses: sales_entries
-- Stored sales from files landed by 2023-01-01 (run 2023-01-05 08:00) merged
-- with the later files (run 2025-08-05 08:00).
WITH ranked AS (
    SELECT *, landed_at <= TIMESTAMP '2023-01-01 00:00:00' AS early,
           row_number() OVER (PARTITION BY landed_at <= TIMESTAMP '2023-01-01 00:00:00',
                                           month, state, store_id
                              ORDER BY landed_at DESC, file_name DESC, mi DESC, si DESC) AS rn
    FROM sales_entries WHERE reject IS NULL
),
t AS (SELECT * FROM ranked WHERE early AND rn = 1),
b AS (SELECT * FROM ranked WHERE NOT early AND rn = 1)
SELECT month, state, store_id, category_445_sales, category_445_share, category_448_sales,
       category_448_share, national_445_total, national_448_total, last_updated,
       TIMESTAMP '2025-08-05 08:00:00' AS loaded_at
FROM b
UNION ALL
SELECT month, state, store_id, category_445_sales, category_445_share, category_448_sales,
       category_448_share, national_445_total, national_448_total, last_updated,
       TIMESTAMP '2023-01-05 08:00:00'
FROM t WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.month = t.month AND b.state = t.state
                                           AND b.store_id = t.store_id)
