SELECT reading_id, series_id,
    wind_generation / nullif(wind_capacity, 0) AS wind_cf,
    solar_generation / nullif(solar_capacity, 0) AS solar_cf,
    wind_generation + solar_generation AS total_renewable_generation,
    total_renewable_generation / nullif(nd, 0) AS renewable_share
FROM $readings
