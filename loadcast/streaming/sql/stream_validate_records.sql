SELECT record_id, source_name, ts, demand,
    CASE WHEN ts IS NULL THEN 'bad_time' WHEN demand IS NULL THEN 'no_demand'
         WHEN arrived_at > ts + INTERVAL 2 HOUR THEN 'late' ELSE 'ok' END AS verdict
FROM $telemetry
