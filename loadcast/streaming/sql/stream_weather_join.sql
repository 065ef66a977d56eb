SELECT * REPLACE (coalesce(obs_count, 0) AS obs_count)
FROM (
    SELECT series_id, city_id, date_trunc('hour', ts) AS hour_start, count(*) AS reading_count,
        avg(nd) AS mean_demand
    FROM $timed_readings WHERE city_id IS NOT NULL GROUP BY ALL
) LEFT JOIN (
    SELECT city_id, date_trunc('hour', ts) AS hour_start, count(*) AS obs_count,
        avg(temperature_c) AS mean_temperature
    FROM $observations GROUP BY ALL
) USING (city_id, hour_start)
