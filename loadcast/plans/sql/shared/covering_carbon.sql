SELECT reading_id, series_id, ts,
    count(interval_id) OVER (PARTITION BY reading_id) AS match_count,
    interval_id, carbon_intensity_forecast, carbon_intensity_actual
FROM $timed_readings r
LEFT JOIN $intervals c ON c.city_id = r.city_id AND datetime_from <= ts AND ts < datetime_to
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY fetched_at DESC, interval_id DESC) = 1
