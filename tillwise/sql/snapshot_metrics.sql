-- uses: mart_retail_analysis
-- With an empty history, one open version per mart row at the run time.
SELECT *, TIMESTAMP '2025-08-05 08:00:00' AS updated_at,
       TIMESTAMP '2025-08-05 08:00:00' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
FROM mart_retail_analysis
