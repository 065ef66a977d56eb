SELECT reading_id, series_id, r.ts, obs_id,
    temperature_c, humidity_percent, pressure_hpa, wind_speed_ms, weather_description
FROM $readings r LEFT JOIN (
    SELECT * FROM $observations
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY ts, obs_id) = 1
) USING (city_id)
