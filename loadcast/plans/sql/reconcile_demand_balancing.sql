SELECT series_id, settlement_date, count(*) AS balancing_periods, count(n) AS matched_periods,
    avg(abs(b - n)) AS mean_abs_diff, max(abs(b - n)) AS max_abs_diff
FROM (
    SELECT series_id, settlement_date, settlement_period, avg(demand_mw) AS b
    FROM $balancing_records
    WHERE COLUMNS('^(series_id|settlement_.*|demand_mw)') IS NOT NULL GROUP BY ALL
) LEFT JOIN (
    SELECT series_id, settlement_date, settlement_period, avg(nd) AS n FROM $readings GROUP BY ALL
) USING (series_id, settlement_date, settlement_period)
GROUP BY ALL
