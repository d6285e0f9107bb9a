WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model_name, month, store_id
                                 ORDER BY run_at DESC, horizon_months ASC, forecast_id DESC) AS rn
    FROM forecast_log
)
SELECT model_name, month, store_id, forecast_id, run_at, horizon_months, state,
       forecast_445_sales, forecast_448_sales
FROM ranked WHERE rn = 1
