SELECT reading_id, series_id,
    row_number() OVER (PARTITION BY series_id ORDER BY loaded_at, reading_id) - 1 AS row_no,
    TIMESTAMP '2024-01-01' + to_hours(row_no) AS synthetic_ts, nd
FROM $readings
