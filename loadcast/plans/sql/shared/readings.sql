SELECT DISTINCT
    reading_id, series_id, city_id, settlement_date, settlement_period, ts, loaded_at,
    $known(nd) AS nd, $known(tsd) AS tsd, $known(england_wales_demand) AS england_wales_demand,
    $known(wind_generation) AS wind_generation, $known(wind_capacity) AS wind_capacity,
    $known(solar_generation) AS solar_generation, $known(solar_capacity) AS solar_capacity
FROM demand_readings
