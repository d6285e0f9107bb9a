-- uses: sales_documents, indicator_documents, weather_documents
SELECT 'sales' AS feed, file_name, landed_at, reason IS NULL AS valid, reason FROM sales_documents
UNION ALL
SELECT 'indicators', file_name, landed_at, reason IS NULL, reason FROM indicator_documents
UNION ALL
SELECT 'weather', file_name, landed_at, reason IS NULL, reason FROM weather_documents
