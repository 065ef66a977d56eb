SELECT reading_id, ts, (isodow(ts) > 5)::INT AS is_weekend,
    (isodow(ts) = 1)::INT AS is_monday, (isodow(ts) = 5)::INT AS is_friday,
    (hour(ts) BETWEEN 9 AND 17 AND isodow(ts) <= 5)::INT AS is_business_hours,
    (hour(ts) BETWEEN 7 AND 9)::INT AS is_peak_morning,
    (hour(ts) BETWEEN 17 AND 20)::INT AS is_peak_evening,
    (hour(ts) NOT BETWEEN 7 AND 21)::INT AS is_night,
    (month(ts) NOT BETWEEN 3 AND 11)::INT AS is_winter,
    (month(ts) BETWEEN 3 AND 5)::INT AS is_spring,
    (month(ts) BETWEEN 6 AND 8)::INT AS is_summer, (month(ts) BETWEEN 9 AND 11)::INT AS is_autumn,
    $is_holiday AS is_holiday
FROM $timed_readings
