SELECT reading_id, row_number() OVER (ORDER BY ts NULLS LAST, reading_id) AS row_no,
    series_id, ts, nd
FROM $readings
