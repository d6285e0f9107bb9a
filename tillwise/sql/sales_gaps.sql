-- uses: load_retail_sales
WITH span AS (
    SELECT state, store_id, min(month) AS lo, max(month) AS hi FROM load_retail_sales GROUP BY 1, 2
),
every AS (
    SELECT state, store_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month
    FROM span
)
SELECT e.state, e.store_id, e.month FROM every e
WHERE NOT EXISTS (SELECT 1 FROM load_retail_sales s
                  WHERE s.state = e.state AND s.store_id = e.store_id AND s.month = e.month)
