WITH framed AS (
    SELECT *, avg(nd) OVER (series ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS target_ma_24h,
        avg(nd) OVER (series ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS target_ma_168h,
        2 * pi() * hour(ts) / 24 AS h, 2 * pi() * (isodow(ts) - 1) / 7 AS d,
        2 * pi() * month(ts) / 12 AS m
    FROM $windowed_readings
    WINDOW series AS (PARTITION BY series_id ORDER BY ts, reading_id)
)
SELECT reading_id, series_id, ts, nd AS target,
    sin(h) AS hour_sin, cos(h) AS hour_cos, sin(d) AS dow_sin, cos(d) AS dow_cos,
    sin(m) AS month_sin, cos(m) AS month_cos, (isodow(ts) > 5)::INT AS is_weekend,
    (hour(ts) BETWEEN 9 AND 17 AND isodow(ts) <= 5)::INT AS is_business_hours,
    (hour(ts) BETWEEN 7 AND 9)::INT AS is_peak_morning,
    (hour(ts) BETWEEN 17 AND 20)::INT AS is_peak_evening,
    (month(ts) NOT BETWEEN 3 AND 11)::INT AS is_winter,
    (month(ts) BETWEEN 6 AND 8)::INT AS is_summer,
    $is_holiday AS is_holiday, city.* EXCLUDE (city_id),
    demand_lag_1h AS target_lag_1h, demand_lag_24h AS target_lag_24h,
    demand_lag_168h AS target_lag_168h, target_ma_24h, target_ma_168h
FROM framed LEFT JOIN $climate city USING (city_id)
WHERE nd IS NOT NULL
