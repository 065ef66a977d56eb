SELECT reading_id, series_id, settlement_date, settlement_period, ts, nd
FROM $readings WHERE settlement_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-02'
