WITH days AS (
    SELECT series_id, day::DATE AS settlement_date, day::DATE + 1 AS next_day
    FROM (
        SELECT series_id,
            unnest(generate_series(min(settlement_date), max(settlement_date), INTERVAL 1 DAY))
                AS day
        FROM demand_readings GROUP BY series_id
    )
), counted AS (
    SELECT series_id, settlement_date, expected,
        coalesce(list(DISTINCT settlement_period)
                 FILTER (settlement_period BETWEEN 1 AND expected AND nd IS NOT NULL),
                 []) AS present,
        count(reading_id) AS reading_count,
        count(*) FILTER (settlement_period BETWEEN 1 AND expected) AS good
    FROM (
        SELECT *,
            date_diff('minute', $london_midnight(settlement_date), $london_midnight(next_day)) // 30
                AS expected
        FROM days
    ) LEFT JOIN $readings USING (series_id, settlement_date)
    GROUP BY series_id, settlement_date, expected
)
SELECT series_id, settlement_date, expected AS expected_periods, len(present) AS present_periods,
    [p FOR p IN generate_series(1, expected) IF NOT list_contains(present, p)] AS missing_periods,
    reading_count, reading_count - good AS bad_period_count
FROM counted
