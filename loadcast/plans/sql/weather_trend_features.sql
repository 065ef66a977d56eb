SELECT obs_id, city_id, ts, t - lag(t) OVER city AS temp_rate_1h,
    pressure_hpa - lag(pressure_hpa, 6) OVER city AS pressure_trend_6h,
    CASE WHEN min(t) OVER past < max(t) OVER past
         THEN (t - avg(t) OVER past) / stddev_samp(t) OVER past END AS temp_anomaly_score
FROM (SELECT *, temperature_c AS t FROM $observations)
WINDOW city AS (PARTITION BY city_id ORDER BY ts, obs_id),
    past AS (PARTITION BY city_id ORDER BY ts, obs_id ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
