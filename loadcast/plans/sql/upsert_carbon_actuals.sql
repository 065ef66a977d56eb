SELECT city_id, datetime_from,
    arg_max(COLUMNS('^(datetime_to|carbon_.*)'), (fetched_at, interval_id)) AS "\0",
    max(fetched_at) AS fetched_at
FROM $intervals GROUP BY city_id, datetime_from
