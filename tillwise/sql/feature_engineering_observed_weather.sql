-- uses: feature_engineering, monthly_weather_rollup
SELECT f.month, f.state, f.store_id, f.target_445, f.target_448,
       f.prev_month_445, f.prev_2month_445, f.prev_year_445, f.moving_avg_3m_445, f.mom_growth_445,
       f.prev_month_448, f.prev_2month_448, f.prev_year_448, f.moving_avg_3m_448, f.mom_growth_448,
       f.normalized_confidence, f.normalized_unemployment, f.inflation_rate,
       CASE WHEN r.mean_temp IS NOT NULL THEN CASE WHEN r.mean_temp < 0 THEN 1 ELSE 0 END END AS is_freezing,
       CASE WHEN r.mean_temp IS NOT NULL THEN CASE WHEN r.mean_temp BETWEEN 0 AND 15 THEN 1 ELSE 0 END END AS is_cold,
       CASE WHEN r.mean_temp IS NOT NULL THEN CASE WHEN r.mean_temp BETWEEN 15 AND 25 THEN 1 ELSE 0 END END AS is_mild,
       CASE WHEN r.mean_temp IS NOT NULL THEN CASE WHEN r.mean_temp > 25 THEN 1 ELSE 0 END END AS is_hot,
       CASE WHEN r.mean_precipitation IS NOT NULL THEN CASE WHEN r.mean_precipitation = 0 THEN 1 ELSE 0 END END AS is_dry,
       CASE WHEN r.mean_precipitation IS NOT NULL THEN CASE WHEN r.mean_precipitation > 50 THEN 1 ELSE 0 END END AS is_heavy_rain,
       f.month_number, f.year, f.is_winter, f.is_summer, f.is_holiday_season, f.month_sin, f.month_cos,
       f.holiday_confidence_interaction,
       CASE WHEN r.mean_temp IS NOT NULL THEN CASE WHEN r.mean_temp > 25 THEN 1 ELSE 0 END END
           * f.mom_growth_448 AS hot_weather_clothing_growth,
       f.winter_food_growth
FROM feature_engineering f
LEFT JOIN monthly_weather_rollup r ON r.state = f.state AND r.month = f.month
