SELECT feed, settlement_date, count(*) AS record_count, count(DISTINCT page_id) AS page_count,
    count(demand) AS demand_count, sum(demand) AS demand_sum
FROM (
    SELECT 'demand' AS feed, settlement_date, page_id, nd AS demand FROM $demand_records
    UNION ALL SELECT 'balancing', settlement_date, page_id, demand_mw FROM $balancing_records
)
GROUP BY ALL
