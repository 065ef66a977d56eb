WITH kept AS $current_readings
SELECT series_id, ts, nd,
    (SELECT nd FROM kept k WHERE k.series_id = r.series_id AND k.ts = r.ts - to_hours(1)) AS lag_1h,
    (SELECT nd FROM kept k WHERE k.series_id = r.series_id AND k.ts = r.ts - to_hours(24))
        AS lag_24h,
    (SELECT nd FROM kept k WHERE k.series_id = r.series_id AND k.ts = r.ts - to_hours(168))
        AS lag_168h,
    avg(nd) OVER last_day AS mean_24h, avg(nd) OVER last_week AS mean_168h,
    count(nd) OVER last_day AS count_24h
FROM kept r
WINDOW last_day AS (PARTITION BY series_id ORDER BY epoch_us(ts) RANGE 86399999999 PRECEDING),
    last_week AS (PARTITION BY series_id ORDER BY epoch_us(ts) RANGE 604799999999 PRECEDING)
