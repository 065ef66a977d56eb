WITH live AS (
    SELECT series_id, time_bucket(INTERVAL 30 MINUTE, ts) AS slot_start, count(*) AS n,
        avg(demand) AS mw
    FROM $telemetry
    JOIN (SELECT source_name, min(series_id) AS series_id FROM meters GROUP BY 1) USING (source_name)
    WHERE ts IS NOT NULL AND demand IS NOT NULL GROUP BY 1, 2
), settled AS (
    SELECT series_id, time_bucket(INTERVAL 30 MINUTE, ts) AS slot_start, count(*) AS n, avg(nd) AS mw
    FROM $current_readings WHERE nd IS NOT NULL GROUP BY 1, 2
)
SELECT series_id, slot_start, coalesce(live.n, 0) AS live_count, live.mw AS live_demand,
    coalesce(settled.n, 0) AS settled_count, settled.mw AS settled_demand,
    settled_count = 0 AS is_provisional, coalesce(settled.mw, live.mw) AS demand_current
FROM live FULL JOIN settled USING (series_id, slot_start)
