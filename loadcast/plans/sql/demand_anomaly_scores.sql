SELECT reading_id, series_id, ts, nd, count(nd) OVER past AS history_count,
    CASE WHEN min(nd) OVER past < max(nd) OVER past
         THEN (nd - avg(nd) OVER past) / stddev_samp(nd) OVER past END AS demand_anomaly_score
FROM $timed_readings
WINDOW past AS (
    PARTITION BY series_id ORDER BY ts, reading_id ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING
)
