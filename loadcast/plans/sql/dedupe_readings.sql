SELECT min(reading_id) AS reading_id, series_id, ts, nd, min(loaded_at) AS first_loaded_at,
    count(*) AS copies
FROM $readings JOIN (SELECT reading_id FROM demand_readings) USING (reading_id)
GROUP BY series_id, city_id, settlement_date, settlement_period, ts, nd, tsd, england_wales_demand,
    wind_generation, wind_capacity, solar_generation, solar_capacity
