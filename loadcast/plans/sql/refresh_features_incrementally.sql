SELECT reading_id, series_id, ts, demand_lag_1h, demand_lag_168h, demand_ma_24h,
    CASE WHEN loaded_at >= TIMESTAMP '2024-10-28' THEN 'new'
         WHEN max(loaded_at) OVER past >= TIMESTAMP '2024-10-28' THEN 'recomputed'
         ELSE 'kept' END AS refresh_state
FROM $windowed_readings
WINDOW past AS (
    PARTITION BY series_id ORDER BY ts, reading_id ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING
)
