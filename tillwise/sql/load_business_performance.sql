WITH conf AS (
    SELECT DISTINCT month, upper(trim(state)) AS state, store_id, trim(category_code) AS category_code,
           inventory_value, storage_cost, insurance_cost, obsolescence_cost, total_carrying_cost,
           stockout_events, total_demand, lost_sales_value, labor_hours_planned, labor_hours_actual,
           decision_request_time, decision_made_time, loaded_at
    FROM business_performance
    WHERE trim(category_code) IN ('445', '448')
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY month, store_id, category_code
                           ORDER BY loaded_at DESC NULLS LAST) AS rk
    FROM conf
),
top AS (
    SELECT *, count(*) OVER (PARTITION BY month, store_id, category_code) AS n_top
    FROM ranked WHERE rk = 1
)
SELECT month, state, store_id, category_code, inventory_value, storage_cost, insurance_cost,
       obsolescence_cost, total_carrying_cost, stockout_events, total_demand, lost_sales_value,
       labor_hours_planned, labor_hours_actual, decision_request_time, decision_made_time, loaded_at
FROM top WHERE n_top = 1
