-- uses: forecast_vs_actual
WITH u AS (
    SELECT model_name, horizon_months, '445' AS category_code, actual_445_sales AS a, forecast_445_sales AS f
    FROM forecast_vs_actual
    UNION ALL
    SELECT model_name, horizon_months, '448', actual_448_sales, forecast_448_sales FROM forecast_vs_actual
)
SELECT model_name, horizon_months, category_code, count(*) AS n, avg(f - a) AS mean_error,
       100 * avg((f - a) / a) FILTER (WHERE a <> 0) AS mean_pct_error
FROM u WHERE a IS NOT NULL AND f IS NOT NULL
GROUP BY 1, 2, 3
