-- uses: clean_weather_observations
SELECT state, CAST(date_trunc('month', observed_at) AS DATE) AS month,
       count(*) AS n_readings,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(observed_at) > CAST(86400000000 AS BIGINT)) AS n_late,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(observed_at) > CAST(86400000000 AS BIGINT))
           / count(*) AS late_share,
       max((epoch_us(received_at) - epoch_us(observed_at)) / 3600000000.0) AS max_delay_hours
FROM clean_weather_observations
GROUP BY 1, 2
