SELECT * FROM $balancing_records
