SELECT *,
    lag(nd, 1) OVER series AS demand_lag_1h,
    lag(nd, 24) OVER series AS demand_lag_24h,
    lag(nd, 168) OVER series AS demand_lag_168h,
    avg(nd) OVER (series ROWS 23 PRECEDING) AS demand_ma_24h,
    avg(nd) OVER (series ROWS 167 PRECEDING) AS demand_ma_168h,
    nd - demand_lag_1h AS demand_rate_1h
FROM $timed_readings
WINDOW series AS (PARTITION BY series_id ORDER BY ts, reading_id)
