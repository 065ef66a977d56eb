SELECT reading_id, series_id, ts, demand_ma_24h, demand_ma_168h,
    stddev_samp(nd) OVER (PARTITION BY series_id ORDER BY ts, reading_id ROWS 23 PRECEDING)
        AS demand_std_24h
FROM $windowed_readings
