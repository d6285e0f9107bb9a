-- uses: forecast_vs_actual
WITH g AS (
    SELECT model_name, horizon_months,
           100 * avg(abs(actual_445_sales - forecast_445_sales) / actual_445_sales)
               FILTER (WHERE actual_445_sales <> 0 AND forecast_445_sales IS NOT NULL) AS mape_445,
           100 * avg(abs(actual_448_sales - forecast_448_sales) / actual_448_sales)
               FILTER (WHERE actual_448_sales <> 0 AND forecast_448_sales IS NOT NULL) AS mape_448
    FROM forecast_vs_actual GROUP BY 1, 2
)
SELECT *, mape_445 < 15 AS meets_target_445, mape_448 < 15 AS meets_target_448 FROM g
