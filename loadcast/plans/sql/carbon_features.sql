SELECT interval_id, city_id, datetime_from,
    if(a < 200, 1, 0) AS carbon_intensity_actual_low,
    if(a >= 200 AND a < 300, 1, 0) AS carbon_intensity_actual_medium,
    if(a >= 300, 1, 0) AS carbon_intensity_actual_high,
    if(f < 200, 1, 0) AS carbon_intensity_forecast_low,
    if(f >= 200 AND f < 300, 1, 0) AS carbon_intensity_forecast_medium,
    if(f >= 300, 1, 0) AS carbon_intensity_forecast_high,
    a - lag(a) OVER city AS carbon_intensity_actual_rate_1h,
    f - lag(f) OVER city AS carbon_intensity_forecast_rate_1h,
    a - f AS carbon_forecast_error, abs(a - f) AS carbon_forecast_abs_error
FROM (SELECT *, carbon_intensity_actual AS a, carbon_intensity_forecast AS f FROM $intervals)
WINDOW city AS (PARTITION BY city_id ORDER BY datetime_from, interval_id)
