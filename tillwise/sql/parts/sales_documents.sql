-- One row per sales feed row: the parsed document, its store and update
-- date when well formed, and the first reason it is refused (NULL if valid).
WITH docs AS (
    SELECT row_number() OVER () AS rid, file_name, landed_at, body,
           CASE WHEN body IS NULL OR trim(body) = '' THEN NULL
                WHEN NOT json_valid(body) THEN NULL
                WHEN json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS j
    FROM sales_feed
),
months AS (
    SELECT d.rid, t.mk, d.j -> 'sales_data' -> t.mk AS mv
    FROM docs d, unnest(json_keys(d.j -> 'sales_data')) WITH ORDINALITY AS t(mk, mi)
    WHERE json_type(d.j -> 'sales_data') = 'OBJECT'
),
states AS (
    SELECT m.rid, m.mv -> 'states' -> t.sk AS sv
    FROM months m, unnest(json_keys(m.mv -> 'states')) WITH ORDINALITY AS t(sk, si)
    WHERE json_type(m.mv -> 'states') = 'OBJECT'
),
state_ok AS (
    SELECT rid, bool_and(
        json_type(sv) = 'OBJECT'
        AND json_type(sv -> 'category_445') = 'OBJECT' AND json_type(sv -> 'category_448') = 'OBJECT'
        AND json_type(sv -> 'category_445' -> 'sales_value') IS NOT NULL
        AND json_type(sv -> 'category_445' -> 'state_share') IS NOT NULL
        AND json_type(sv -> 'category_448' -> 'sales_value') IS NOT NULL
        AND json_type(sv -> 'category_448' -> 'state_share') IS NOT NULL) AS ok
    FROM states GROUP BY rid
),
month_ok AS (
    SELECT rid, bool_and(coalesce(
        json_type(mv -> 'national_total') = 'OBJECT'
        AND json_type(mv -> 'national_total' -> 'category_445') IS NOT NULL
        AND json_type(mv -> 'national_total' -> 'category_448') IS NOT NULL
        AND json_type(mv -> 'states') = 'OBJECT' AND len(json_keys(mv -> 'states')) > 0, false)) AS ok
    FROM months GROUP BY rid
),
checked AS (
    SELECT d.rid, d.file_name, d.landed_at, d.body, d.j,
           CASE WHEN json_type(d.j -> 'metadata' -> 'store_id') IN ('BIGINT', 'UBIGINT')
                THEN CAST(d.j -> 'metadata' ->> 'store_id' AS BIGINT) END AS store_id,
           CASE WHEN json_type(d.j -> 'metadata' -> 'last_updated') = 'VARCHAR'
                 AND regexp_full_match(d.j -> 'metadata' ->> 'last_updated', '\d{4}-\d{2}-\d{2}')
                THEN TRY_CAST(d.j -> 'metadata' ->> 'last_updated' AS DATE) END AS lu,
           coalesce(mo.ok, true) AND coalesce(so.ok, true) AS entries_ok
    FROM docs d LEFT JOIN month_ok mo ON mo.rid = d.rid LEFT JOIN state_ok so ON so.rid = d.rid
)
SELECT rid, file_name, landed_at, j, store_id, CAST(lu AS TIMESTAMP) AS last_updated,
       CASE WHEN body IS NULL OR trim(body) = '' THEN 'empty'
            WHEN j IS NULL THEN 'unparseable'
            WHEN json_type(j -> 'metadata') IS DISTINCT FROM 'OBJECT' OR lu IS NULL OR store_id IS NULL
                 OR json_type(j -> 'sales_data') IS DISTINCT FROM 'OBJECT' OR NOT entries_ok
                 THEN 'missing_key'
            WHEN len(json_keys(j -> 'sales_data')) = 0 THEN 'no_data' END AS reason
FROM checked
