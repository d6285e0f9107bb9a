-- uses: weather_documents, weather_records
SELECT file_name, landed_at, CAST(NULL AS INTEGER) AS position,
       CAST(NULL AS VARCHAR) AS month_key, reason
FROM weather_documents WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, landed_at, position, month_key, reject
FROM weather_records WHERE reject IS NOT NULL
