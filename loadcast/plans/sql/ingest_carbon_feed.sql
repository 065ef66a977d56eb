SELECT * FROM $carbon_records
