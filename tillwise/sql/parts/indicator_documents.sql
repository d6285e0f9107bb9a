-- One row per indicator feed row with its parsed body and the first reason
-- it is refused (NULL if valid).
WITH docs AS (
    SELECT row_number() OVER () AS rid, file_name, landed_at, body,
           CASE WHEN body IS NULL OR trim(body) = '' THEN NULL
                WHEN NOT json_valid(body) THEN NULL
                WHEN json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS j
    FROM indicator_feed
),
months AS (
    SELECT d.rid, t.mk, d.j -> t.mk AS mv
    FROM docs d, unnest(json_keys(d.j)) WITH ORDINALITY AS t(mk, mi)
    WHERE d.j IS NOT NULL
),
bad AS (
    SELECT DISTINCT rid FROM months
    WHERE json_type(mv) <> 'OBJECT' OR NOT regexp_full_match(mk, '\d{4}-\d{2}-\d{2}')
       OR TRY_CAST(mk AS DATE) IS NULL
)
SELECT rid, file_name, landed_at, j,
       CASE WHEN body IS NULL OR trim(body) = '' THEN 'empty'
            WHEN j IS NULL OR rid IN (SELECT rid FROM bad) THEN 'unparseable'
            WHEN len(json_keys(j)) = 0 THEN 'no_data' END AS reason
FROM docs
