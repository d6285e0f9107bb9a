-- uses: weather_records
WITH ranked AS (
    SELECT *, landed_at <= TIMESTAMP '2023-01-01 00:00:00' AS early,
           row_number() OVER (PARTITION BY landed_at <= TIMESTAMP '2023-01-01 00:00:00', state, month
                              ORDER BY landed_at DESC, file_name DESC, position DESC, mi DESC) AS rn
    FROM weather_records WHERE reject IS NULL
),
t AS (SELECT * FROM ranked WHERE early AND rn = 1),
b AS (SELECT * FROM ranked WHERE NOT early AND rn = 1)
SELECT state, month, mean_temp, mean_pressure, mean_humidity, mean_wind, mean_precipitation,
       mean_clouds, sunshine_hours_total, TIMESTAMP '2025-08-05 08:00:00' AS loaded_at
FROM b
UNION ALL
SELECT state, month, mean_temp, mean_pressure, mean_humidity, mean_wind, mean_precipitation,
       mean_clouds, sunshine_hours_total, TIMESTAMP '2023-01-05 08:00:00'
FROM t WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.state = t.state AND b.month = t.month)
