SELECT *,
    CASE WHEN temperature_c IS NOT NULL THEN greatest(18 - temperature_c, 0) END AS hdd,
    CASE WHEN temperature_c IS NOT NULL THEN greatest(temperature_c - 22, 0) END AS cdd
FROM (
    SELECT DISTINCT
        obs_id, city_id, ts, weather_description,
        $known(temperature_c) AS temperature_c,
        $known(humidity_percent) AS humidity_percent,
        $known(pressure_hpa) AS pressure_hpa,
        $known(wind_speed_ms) AS wind_speed_ms
    FROM weather_obs
)
