-- uses: forecast_vs_actual
SELECT model_name, month, state,
       100 * avg(abs(actual_445_sales - forecast_445_sales) / actual_445_sales)
           FILTER (WHERE actual_445_sales <> 0 AND forecast_445_sales IS NOT NULL) AS mape_445,
       count(*) FILTER (WHERE actual_445_sales <> 0 AND forecast_445_sales IS NOT NULL) AS n_445,
       100 * avg(abs(actual_448_sales - forecast_448_sales) / actual_448_sales)
           FILTER (WHERE actual_448_sales <> 0 AND forecast_448_sales IS NOT NULL) AS mape_448,
       count(*) FILTER (WHERE actual_448_sales <> 0 AND forecast_448_sales IS NOT NULL) AS n_448
FROM forecast_vs_actual
GROUP BY model_name, month, state
