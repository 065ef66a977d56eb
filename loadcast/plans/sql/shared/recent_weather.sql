SELECT r.reading_id, r.series_id, r.ts, w.obs_id, w.ts AS obs_ts,
    temperature_c, humidity_percent, pressure_hpa, wind_speed_ms, hdd, cdd
FROM $timed_readings r
LEFT JOIN $observations w
    ON w.city_id = r.city_id AND w.ts BETWEEN r.ts - INTERVAL 3 HOUR AND r.ts
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY w.ts DESC, w.obs_id DESC) = 1
