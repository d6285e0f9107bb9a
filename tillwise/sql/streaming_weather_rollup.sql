-- uses: monthly_weather_rollup
-- Once every report has streamed in, the result equals the batch rollup.
SELECT * FROM monthly_weather_rollup
