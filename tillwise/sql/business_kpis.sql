-- uses: load_business_performance
WITH y AS (
    SELECT CAST(year(month) AS INTEGER) AS year, state, category_code,
           sum(total_carrying_cost) AS carrying_cost, sum(stockout_events) AS stockout_events,
           sum(lost_sales_value) AS lost_sales_value,
           sum(labor_hours_planned) AS planned, sum(labor_hours_actual) AS actual,
           avg((epoch_us(decision_made_time) - epoch_us(decision_request_time)) / 3600000000.0) AS mean_decision_hours
    FROM load_business_performance
    GROUP BY 1, 2, 3
)
SELECT c.year, c.state, c.category_code, c.carrying_cost,
       1 - c.carrying_cost / nullif(p.carrying_cost, 0) AS carrying_cost_reduction,
       CAST(c.stockout_events AS BIGINT) AS stockout_events,
       1 - CAST(c.stockout_events AS DOUBLE) / nullif(p.stockout_events, 0) AS stockout_reduction,
       1 - c.actual / nullif(c.planned, 0) AS labor_efficiency,
       c.lost_sales_value, c.mean_decision_hours
FROM y c LEFT JOIN y p ON p.state = c.state AND p.category_code = c.category_code AND p.year = c.year - 1
