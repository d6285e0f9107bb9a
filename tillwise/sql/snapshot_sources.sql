-- uses: sales_entries
-- Versions of each sales key as files land: a new version only when a
-- measure or national total changes; zero-length versions are dropped.
WITH per_file AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY month, state, store_id, landed_at, file_name
                                     ORDER BY mi DESC, si DESC) AS rn
        FROM sales_entries WHERE reject IS NULL) t WHERE rn = 1
),
marked AS (
    SELECT *,
           row_number() OVER w = 1
           OR category_445_sales IS DISTINCT FROM lag(category_445_sales) OVER w
           OR category_445_share IS DISTINCT FROM lag(category_445_share) OVER w
           OR category_448_sales IS DISTINCT FROM lag(category_448_sales) OVER w
           OR category_448_share IS DISTINCT FROM lag(category_448_share) OVER w
           OR national_445_total IS DISTINCT FROM lag(national_445_total) OVER w
           OR national_448_total IS DISTINCT FROM lag(national_448_total) OVER w AS changed
    FROM per_file
    WINDOW w AS (PARTITION BY month, state, store_id ORDER BY landed_at, file_name)
),
versions AS (
    SELECT month, state, store_id, category_445_sales, category_445_share, category_448_sales,
           category_448_share, national_445_total, national_448_total, last_updated,
           landed_at AS valid_from,
           lead(landed_at) OVER (PARTITION BY month, state, store_id ORDER BY landed_at, file_name) AS valid_to
    FROM marked WHERE changed
)
SELECT * FROM versions WHERE valid_to IS NULL OR valid_to > valid_from
