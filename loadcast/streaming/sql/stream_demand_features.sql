SELECT reading_id, series_id, ts, COLUMNS('^demand_') FROM $windowed_readings
