SELECT * FROM $intervals
QUALIFY row_number() OVER (
    PARTITION BY city_id, datetime_from ORDER BY fetched_at DESC, interval_id DESC
) = 1
