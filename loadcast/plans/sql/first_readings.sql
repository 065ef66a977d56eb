SELECT reading_id, series_id,
    row_number() OVER (PARTITION BY series_id ORDER BY ts, reading_id) AS row_no,
    ts, nd AS demand_current, (isodow(ts) > 5)::INT AS is_weekend
FROM $timed_readings QUALIFY row_no <= 5
