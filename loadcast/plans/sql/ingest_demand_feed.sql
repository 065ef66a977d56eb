SELECT * EXCLUDE (fetched_at) FROM $demand_records WHERE year(settlement_date) = 2024
