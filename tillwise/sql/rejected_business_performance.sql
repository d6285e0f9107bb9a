WITH conf AS (
    SELECT month, upper(trim(state)) AS state, store_id, trim(category_code) AS category_code,
           inventory_value, storage_cost, insurance_cost, obsolescence_cost, total_carrying_cost,
           stockout_events, total_demand, lost_sales_value, labor_hours_planned, labor_hours_actual,
           decision_request_time, decision_made_time, loaded_at
    FROM business_performance
),
kept AS (SELECT DISTINCT * FROM conf WHERE category_code IN ('445', '448')),
top AS (
    SELECT * FROM (
        SELECT *, rank() OVER (PARTITION BY month, store_id, category_code
                               ORDER BY loaded_at DESC NULLS LAST) AS rk
        FROM kept) t WHERE rk = 1
),
ties AS (
    SELECT *, count(*) OVER (PARTITION BY month, store_id, category_code) AS n FROM top
)
SELECT *, 'bad_category' AS reason FROM conf
WHERE category_code IS NULL OR category_code NOT IN ('445', '448')
UNION ALL
SELECT month, state, store_id, category_code, inventory_value, storage_cost, insurance_cost,
       obsolescence_cost, total_carrying_cost, stockout_events, total_demand, lost_sales_value,
       labor_hours_planned, labor_hours_actual, decision_request_time, decision_made_time,
       loaded_at, 'ambiguous'
FROM ties WHERE n > 1
