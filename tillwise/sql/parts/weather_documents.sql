-- One row per climate feed row with its entries and the first reason it is
-- refused (NULL if valid; a body without weather_data is valid and empty).
WITH docs AS (
    SELECT row_number() OVER () AS rid, file_name, landed_at, body,
           CASE WHEN body IS NULL OR trim(body) = '' THEN NULL
                WHEN NOT json_valid(body) THEN NULL
                WHEN json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS j
    FROM weather_feed
),
entries AS (
    SELECT d.rid, t.e
    FROM docs d, unnest(CAST(d.j -> 'weather_data' AS JSON[])) WITH ORDINALITY AS t(e, pos)
    WHERE json_type(d.j -> 'weather_data') = 'ARRAY'
),
months AS (
    SELECT e.rid, e.e -> 'monthly_weather' -> t.mk AS mv
    FROM entries e, unnest(json_keys(e.e -> 'monthly_weather')) AS t(mk)
    WHERE json_type(e.e -> 'monthly_weather') = 'OBJECT'
),
missing AS (
    SELECT rid FROM entries
    WHERE json_type(e -> 'state_name') IS NULL
       OR json_type(e -> 'monthly_weather') IS DISTINCT FROM 'OBJECT'
    UNION
    SELECT rid FROM months
    WHERE json_type(mv) <> 'OBJECT'
       OR json_type(mv -> 'temp' -> 'mean') IS NULL OR json_type(mv -> 'pressure' -> 'mean') IS NULL
       OR json_type(mv -> 'humidity' -> 'mean') IS NULL OR json_type(mv -> 'wind' -> 'mean') IS NULL
       OR json_type(mv -> 'precipitation' -> 'mean') IS NULL OR json_type(mv -> 'clouds' -> 'mean') IS NULL
       OR json_type(mv -> 'sunshine_hours_total') IS NULL
)
SELECT rid, file_name, landed_at, j,
       CASE WHEN body IS NULL OR trim(body) = '' THEN 'empty'
            WHEN j IS NULL THEN 'unparseable'
            WHEN json_type(j -> 'weather_data') NOT IN ('ARRAY', 'NULL') THEN 'unparseable'
            WHEN rid IN (SELECT rid FROM entries WHERE json_type(e) <> 'OBJECT') THEN 'unparseable'
            WHEN rid IN (SELECT rid FROM missing) THEN 'missing_key' END AS reason
FROM docs
