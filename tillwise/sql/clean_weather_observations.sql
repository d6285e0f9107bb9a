WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, observed_at
                                 ORDER BY received_at DESC, temp_c DESC NULLS LAST,
                                          pressure_hpa DESC NULLS LAST, humidity_pct DESC NULLS LAST) AS rn
    FROM weather_observations
)
SELECT station_id, observed_at, upper(trim(state)) AS state, received_at,
       CASE WHEN temp_c BETWEEN -90 AND 60 THEN temp_c END AS temp_c,
       CASE WHEN pressure_hpa > 0 AND pressure_hpa <= 1100 THEN pressure_hpa END AS pressure_hpa,
       CASE WHEN humidity_pct BETWEEN 0 AND 100 THEN humidity_pct END AS humidity_pct,
       CASE WHEN wind_ms >= 0 THEN wind_ms END AS wind_ms,
       CASE WHEN precipitation_mm >= 0 THEN precipitation_mm END AS precipitation_mm,
       CASE WHEN clouds_pct BETWEEN 0 AND 100 THEN clouds_pct END AS clouds_pct,
       CASE WHEN sunshine_hours >= 0 THEN sunshine_hours END AS sunshine_hours
FROM ranked WHERE rn = 1
