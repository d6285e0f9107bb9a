-- uses: clean_weather_observations
-- Once every report has streamed in, the result equals the batch cleaning.
SELECT * FROM clean_weather_observations
