-- uses: mart_retail_analysis
WITH u AS (
    SELECT state, '445' AS category_code, 'mean_temp' AS regressor, category_445_sales AS y, mean_temp AS x FROM mart_retail_analysis
    UNION ALL SELECT state, '445', 'mean_precipitation', category_445_sales, mean_precipitation FROM mart_retail_analysis
    UNION ALL SELECT state, '448', 'mean_temp', category_448_sales, mean_temp FROM mart_retail_analysis
    UNION ALL SELECT state, '448', 'mean_precipitation', category_448_sales, mean_precipitation FROM mart_retail_analysis
),
s AS (
    SELECT state, category_code, regressor,
           count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
           covar_samp(y, x) AS cov,
           var_samp(x) FILTER (WHERE y IS NOT NULL) AS vx, var_samp(y) FILTER (WHERE x IS NOT NULL) AS vy
    FROM u GROUP BY 1, 2, 3
)
SELECT state, category_code, regressor, n,
       CASE WHEN vx > 0 THEN cov / vx END AS slope,
       CASE WHEN vx > 0 AND vy > 0 THEN cov * cov / (vx * vy) END AS r2
FROM s
