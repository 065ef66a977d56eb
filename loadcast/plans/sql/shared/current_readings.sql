SELECT * FROM $timed_readings
QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY loaded_at DESC, reading_id DESC) = 1
