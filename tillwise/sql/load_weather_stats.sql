-- uses: weather_records
-- The stored weather table: per state and month of year, the measures of the
-- last record applied (landing time, file name, position in the file).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY state, month
                                 ORDER BY landed_at DESC, file_name DESC, position DESC, mi DESC) AS rn
    FROM weather_records WHERE reject IS NULL
)
SELECT state, month, mean_temp, mean_pressure, mean_humidity, mean_wind, mean_precipitation,
       mean_clouds, sunshine_hours_total, TIMESTAMP '2025-08-05 08:00:00' AS loaded_at
FROM ranked WHERE rn = 1
