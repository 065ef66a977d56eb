WITH gappy AS (
    SELECT reading_id, series_id, ts, nd AS target,
        demand_lag_1h AS target_lag_1h, demand_lag_24h AS target_lag_24h,
        demand_lag_168h AS target_lag_168h, demand_ma_24h AS target_ma_24h,
        demand_ma_168h AS target_ma_168h,
        nd / nullif(demand_ma_24h + 1e-6, 0) AS target_to_daily_avg,
        temperature, hdd, cdd, carbon_intensity_actual, carbon_intensity_forecast
    FROM $windowed_readings LEFT JOIN $climate USING (city_id)
)
SELECT reading_id, series_id, ts,
    coalesce(COLUMNS('^target.*'), median(COLUMNS('^target.*')) OVER series) AS "\0",
    $is_holiday AS is_holiday,
    coalesce(COLUMNS('^(temp|.dd|carbon).*'), median(COLUMNS('^(temp|.dd|carbon).*')) OVER series)
        AS "\0"
FROM gappy
WINDOW series AS (PARTITION BY series_id)
