-- uses: sales_documents
-- One row per (month, state) entry of a valid document, with the first
-- reason the record is refused (NULL if accepted).
WITH months AS (
    SELECT d.*, t.mk, t.mi, d.j -> 'sales_data' -> t.mk AS mv
    FROM sales_documents d, unnest(json_keys(d.j -> 'sales_data')) WITH ORDINALITY AS t(mk, mi)
    WHERE d.reason IS NULL
),
entries AS (
    SELECT m.*, t.sk, t.si, m.mv -> 'states' -> t.sk AS sv
    FROM months m, unnest(json_keys(m.mv -> 'states')) WITH ORDINALITY AS t(sk, si)
),
vals AS (
    SELECT file_name, landed_at, store_id, last_updated, mi, si, mk AS month_key, sk AS state_key,
           CASE WHEN regexp_full_match(mk, '\d{4}-\d{2}') THEN TRY_CAST(mk || '-01' AS DATE)
                WHEN regexp_full_match(mk, '\d{4}-\d{2}-\d{2}')
                THEN CAST(date_trunc('month', TRY_CAST(mk AS DATE)) AS DATE) END AS month,
           upper(trim(sk)) AS state,
           nullif(TRY_CAST(sv -> 'category_445' ->> 'sales_value' AS DOUBLE), 'NaN') AS category_445_sales,
           nullif(TRY_CAST(sv -> 'category_445' ->> 'state_share' AS DOUBLE), 'NaN') AS category_445_share,
           nullif(TRY_CAST(sv -> 'category_448' ->> 'sales_value' AS DOUBLE), 'NaN') AS category_448_sales,
           nullif(TRY_CAST(sv -> 'category_448' ->> 'state_share' AS DOUBLE), 'NaN') AS category_448_share,
           nullif(TRY_CAST(mv -> 'national_total' ->> 'category_445' AS DOUBLE), 'NaN') AS national_445_total,
           nullif(TRY_CAST(mv -> 'national_total' ->> 'category_448' AS DOUBLE), 'NaN') AS national_448_total
    FROM entries
)
SELECT *,
       CASE WHEN NOT coalesce(regexp_full_match(state, '[A-Z]{2}'), false) THEN 'bad_state'
            WHEN category_445_sales IS NULL OR category_445_share IS NULL OR category_448_sales IS NULL
              OR category_448_share IS NULL OR national_445_total IS NULL OR national_448_total IS NULL
            THEN 'null_measure'
            WHEN month IS NULL THEN 'bad_month' END AS reject
FROM vals
