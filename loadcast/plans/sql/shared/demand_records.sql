SELECT page_id, record_no, series_id, fetched_at,
    CASE WHEN regexp_full_match(day_text, '\d{4}-\d{1,2}-\d{1,2}')
         THEN try_cast(day_text AS DATE) END AS settlement_date,
    $whole_number(period_text) AS settlement_period,
    settlement_date + to_minutes((settlement_period::BIGINT - 1) * 30) AS ts,
    $number(nd_text) AS nd,
    $number(tsd_text) AS tsd,
    $number(regional_text) AS england_wales_demand
FROM (
    SELECT *, item ->> 'SETTLEMENT_DATE' AS day_text, item ->> 'SETTLEMENT_PERIOD' AS period_text,
        item ->> 'ND' AS nd_text, item ->> 'TSD' AS tsd_text,
        item ->> 'ENGLAND_WALES_DEMAND' AS regional_text
    FROM $feed_elements WHERE feed = 'demand'
)
WHERE settlement_date IS NOT NULL
