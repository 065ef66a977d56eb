WITH gappy AS (
    SELECT reading_id, obs_id, series_id, ts, $is_holiday AS is_holiday,
        temperature_c AS temperature, w.hdd,
        lag(temperature_c) OVER series AS temperature_lag_1h,
        carbon_intensity_actual, nd AS demand_current,
        lag(nd, 24) OVER series AS demand_lag_24h,
        avg(nd) OVER (series ROWS 167 PRECEDING) AS demand_ma_168h,
        weather_description
    FROM $timed_readings
    LEFT JOIN $observations w USING (city_id, ts)
    LEFT JOIN $climate USING (city_id)
    WINDOW series AS (PARTITION BY series_id ORDER BY ts, reading_id, obs_id)
), commonest AS (
    SELECT series_id, weather_description AS usual FROM gappy WHERE usual IS NOT NULL
    GROUP BY series_id, usual
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY count(*) DESC, usual) = 1
)
SELECT reading_id, obs_id, series_id, ts, is_holiday,
    coalesce(
        COLUMNS('^(temperature|hdd|carbon|demand).*'),
        median(COLUMNS('^(temperature|hdd|carbon|demand).*')) OVER (PARTITION BY series_id)
    ) AS "\0",
    coalesce(weather_description, usual, 'unknown') AS weather_description
FROM gappy LEFT JOIN commonest USING (series_id)
