SELECT * FROM $weather_records
