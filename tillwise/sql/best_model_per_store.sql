-- uses: forecast_vs_actual
WITH u AS (
    SELECT store_id, model_name, '445' AS category_code, actual_445_sales AS a, forecast_445_sales AS f
    FROM forecast_vs_actual WHERE horizon_months = 1
    UNION ALL
    SELECT store_id, model_name, '448', actual_448_sales, forecast_448_sales
    FROM forecast_vs_actual WHERE horizon_months = 1
),
m AS (
    SELECT store_id, category_code, model_name,
           100 * avg(abs(a - f) / abs(a)) AS mape, count(*) AS n
    FROM u WHERE a IS NOT NULL AND f IS NOT NULL AND a <> 0
    GROUP BY 1, 2, 3
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY store_id, category_code ORDER BY mape, model_name) AS rn
    FROM m
)
SELECT store_id, category_code, model_name, mape, n FROM r WHERE rn = 1
