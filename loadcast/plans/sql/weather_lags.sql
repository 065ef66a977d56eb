SELECT obs_id, city_id, ts,
    lag(temperature_c, 1) OVER city AS temperature_lag_1h,
    lag(temperature_c, 24) OVER city AS temperature_lag_24h,
    lag(humidity_percent, 1) OVER city AS humidity_lag_1h,
    lag(humidity_percent, 24) OVER city AS humidity_lag_24h,
    lag(pressure_hpa, 1) OVER city AS pressure_lag_1h,
    lag(pressure_hpa, 24) OVER city AS pressure_lag_24h,
    lag(wind_speed_ms, 1) OVER city AS wind_speed_lag_1h,
    lag(wind_speed_ms, 24) OVER city AS wind_speed_lag_24h
FROM $observations
WINDOW city AS (PARTITION BY city_id ORDER BY ts, obs_id)
