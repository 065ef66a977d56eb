SELECT reading_id, series_id, ts, nd AS demand_current,
    demand_lag_1h, demand_lag_24h, demand_lag_168h, demand_rate_1h
FROM $windowed_readings
