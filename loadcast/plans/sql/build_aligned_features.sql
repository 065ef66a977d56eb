WITH kept AS $current_readings
SELECT series_id, ts, nd, temperature_c AS temperature, hdd, cdd,
    coalesce(carbon_intensity_actual, carbon_intensity_forecast) AS carbon_intensity,
    (SELECT nd FROM kept k WHERE k.series_id = r.series_id AND k.ts = r.ts - to_hours(24))
        AS lag_24h,
    $is_holiday AS is_holiday
FROM kept r
JOIN $recent_weather USING (reading_id, series_id, ts)
JOIN $covering_carbon USING (reading_id, series_id, ts)
