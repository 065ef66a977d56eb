SELECT strftime(settlement_date, 'demand/year=%Y/month=%m/day=%d') AS folder,
    count(*) AS record_count, count(DISTINCT series_id) AS series_count,
    min(ts) AS first_ts, max(ts) AS last_ts, sum($known(nd)) AS nd_sum
FROM demand_readings GROUP BY folder
