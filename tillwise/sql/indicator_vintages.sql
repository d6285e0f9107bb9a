-- uses: indicator_records
WITH per_file AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY month, landed_at, file_name ORDER BY mi DESC) AS rn
        FROM indicator_records) t WHERE rn = 1
),
long AS (
    SELECT month, landed_at, file_name, 'consumer_confidence' AS metric, consumer_confidence AS value FROM per_file
    UNION ALL SELECT month, landed_at, file_name, 'unemployment_rate', unemployment_rate FROM per_file
    UNION ALL SELECT month, landed_at, file_name, 'inflation_rate', inflation_rate FROM per_file
    UNION ALL SELECT month, landed_at, file_name, 'gdp_growth_rate', gdp_growth_rate FROM per_file
    UNION ALL SELECT month, landed_at, file_name, 'federal_funds_rate', federal_funds_rate FROM per_file
    UNION ALL SELECT month, landed_at, file_name, 'retail_sales', retail_sales FROM per_file
),
seq AS (
    SELECT *, row_number() OVER w AS k,
           value IS DISTINCT FROM lag(value) OVER w AS differs
    FROM long
    WINDOW w AS (PARTITION BY month, metric ORDER BY landed_at, file_name)
)
SELECT month, metric,
       max(value) FILTER (WHERE k = 1) AS first_value,
       arg_max_null(value, struct_pack(l := landed_at, f := file_name)) AS latest_value,
       count(*) FILTER (WHERE k > 1 AND differs) AS n_changes,
       min(landed_at) AS first_landed_at,
       max(landed_at) FILTER (WHERE k > 1 AND differs) AS last_changed_at
FROM seq GROUP BY month, metric
