WITH records AS (
    SELECT 'demand' AS feed, settlement_date AS day FROM $demand_records WHERE year(day) = 2024
    UNION ALL SELECT 'balancing', settlement_date FROM $balancing_records
    UNION ALL SELECT 'weather', ts::DATE FROM $weather_records
    UNION ALL SELECT 'carbon', datetime_from::DATE FROM $carbon_records
), by_feed AS (
    SELECT feed, (SELECT count(*) FROM feed_pages p WHERE p.feed = known.feed) AS requests,
        count(records.feed) AS stored, min(day) AS first_day, max(day) AS last_day
    FROM (VALUES ('demand'), ('balancing'), ('weather'), ('carbon')) known(feed)
    LEFT JOIN records USING (feed)
    GROUP BY known.feed
)
SELECT coalesce(feed, 'total') AS feed,
    CASE WHEN sum(stored) > 0 THEN 'success' ELSE 'failed' END AS status,
    sum(requests)::BIGINT AS requests_used, sum(stored)::BIGINT AS record_count,
    min(first_day) AS first_day, max(last_day) AS last_day
FROM by_feed GROUP BY ROLLUP (by_feed.feed)
