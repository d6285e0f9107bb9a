-- uses: weather_documents
WITH entries AS (
    SELECT d.file_name, d.landed_at, t.e, CAST(t.pos - 1 AS INTEGER) AS position
    FROM weather_documents d,
         unnest(CAST(d.j -> 'weather_data' AS JSON[])) WITH ORDINALITY AS t(e, pos)
    WHERE d.reason IS NULL AND json_type(d.j -> 'weather_data') = 'ARRAY'
),
months AS (
    SELECT e.*, t.mk, t.mi, e.e -> 'monthly_weather' -> t.mk AS mv
    FROM entries e, unnest(json_keys(e.e -> 'monthly_weather')) WITH ORDINALITY AS t(mk, mi)
),
vals AS (
    SELECT file_name, landed_at, position, mi, mk AS month_key,
           upper(trim(e ->> 'state_name')) AS state,
           CASE WHEN TRY_CAST(trim(mk) AS INTEGER) BETWEEN 1 AND 12
                THEN lpad(CAST(TRY_CAST(trim(mk) AS INTEGER) AS VARCHAR), 2, '0') END AS month,
           nullif(TRY_CAST(mv -> 'temp' ->> 'mean' AS DOUBLE), 'NaN') AS mean_temp,
           nullif(TRY_CAST(mv -> 'pressure' ->> 'mean' AS DOUBLE), 'NaN') AS mean_pressure,
           nullif(TRY_CAST(mv -> 'humidity' ->> 'mean' AS DOUBLE), 'NaN') AS mean_humidity,
           nullif(TRY_CAST(mv -> 'wind' ->> 'mean' AS DOUBLE), 'NaN') AS mean_wind,
           nullif(TRY_CAST(mv -> 'precipitation' ->> 'mean' AS DOUBLE), 'NaN') AS mean_precipitation,
           nullif(TRY_CAST(mv -> 'clouds' ->> 'mean' AS DOUBLE), 'NaN') AS mean_clouds,
           nullif(TRY_CAST(mv ->> 'sunshine_hours_total' AS DOUBLE), 'NaN') AS sunshine_hours_total
    FROM months
)
SELECT *,
       CASE WHEN NOT coalesce(regexp_full_match(state, '[A-Z]{2}'), false) THEN 'bad_state'
            WHEN mean_temp IS NULL OR mean_pressure IS NULL OR mean_humidity IS NULL OR mean_wind IS NULL
              OR mean_precipitation IS NULL OR mean_clouds IS NULL OR sunshine_hours_total IS NULL
            THEN 'null_measure'
            WHEN month IS NULL THEN 'bad_month' END AS reject
FROM vals
