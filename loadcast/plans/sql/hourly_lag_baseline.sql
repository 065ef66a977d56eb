SELECT series_id, hour(ts) AS hour, count(*) AS n, avg(nd) AS avg_demand, max(nd) AS peak_demand,
    avg(abs(nd - demand_lag_24h)) AS lag24_mae
FROM $windowed_readings GROUP BY ALL
