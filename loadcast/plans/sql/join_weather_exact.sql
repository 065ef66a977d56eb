SELECT reading_id, obs_id, series_id, ts, nd, temperature_c AS temperature,
    humidity_percent AS humidity, pressure_hpa AS pressure, wind_speed_ms AS wind_speed,
    weather_description
FROM $readings LEFT JOIN $observations USING (city_id, ts)
