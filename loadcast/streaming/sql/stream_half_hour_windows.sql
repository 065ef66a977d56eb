SELECT coalesce(source_name, 'unknown') AS source_name,
    time_bucket(INTERVAL 30 MINUTE, ts) AS window_start, count(*) AS record_count,
    avg(demand) AS mean_demand, max(demand) AS peak_demand, avg(temperature) AS mean_temperature
FROM $telemetry WHERE ts IS NOT NULL GROUP BY 1, 2
