SELECT reading_id, ts, year(ts) AS year, month(ts) AS month, day(ts) AS day, hour(ts) AS hour,
    isodow(ts) - 1 AS day_of_week, dayofyear(ts) AS day_of_year, week(ts) AS week_of_year,
    quarter(ts) AS quarter,
    sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
    sin(2 * pi() * day_of_week / 7) AS dow_sin, cos(2 * pi() * day_of_week / 7) AS dow_cos,
    sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
    sin(2 * pi() * day_of_year / 365.25) AS doy_sin, cos(2 * pi() * day_of_year / 365.25) AS doy_cos
FROM $timed_readings
