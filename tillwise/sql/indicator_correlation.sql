-- uses: mart_retail_analysis
WITH v AS (
    SELECT 1 AS i, 'category_445_sales' AS name UNION ALL SELECT 2, 'category_448_sales'
    UNION ALL SELECT 3, 'consumer_confidence' UNION ALL SELECT 4, 'unemployment_rate'
    UNION ALL SELECT 5, 'inflation_rate'
),
long AS (
    SELECT row_number() OVER () AS rid, * FROM mart_retail_analysis
),
cells AS (
    SELECT rid, 1 AS i, category_445_sales AS v FROM long
    UNION ALL SELECT rid, 2, category_448_sales FROM long
    UNION ALL SELECT rid, 3, consumer_confidence FROM long
    UNION ALL SELECT rid, 4, unemployment_rate FROM long
    UNION ALL SELECT rid, 5, inflation_rate FROM long
),
pairs AS (
    SELECT a.i AS ia, b.i AS ib, a.v AS va, b.v AS vb
    FROM cells a JOIN cells b ON a.rid = b.rid AND a.i < b.i
    WHERE a.v IS NOT NULL AND b.v IS NOT NULL
),
s AS (
    SELECT ia, ib, count(*) AS n, covar_samp(va, vb) AS cov, var_samp(va) AS v1, var_samp(vb) AS v2
    FROM pairs GROUP BY 1, 2
),
all_pairs AS (SELECT a.i AS ia, b.i AS ib FROM v a JOIN v b ON a.i < b.i)
SELECT va.name AS var_a, vb.name AS var_b, coalesce(s.n, 0) AS n,
       CASE WHEN s.v1 > 0 AND s.v2 > 0 THEN s.cov / sqrt(s.v1 * s.v2) END AS r
FROM all_pairs p
JOIN v va ON va.i = p.ia JOIN v vb ON vb.i = p.ib
LEFT JOIN s ON s.ia = p.ia AND s.ib = p.ib
