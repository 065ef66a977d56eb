SELECT page_id, record_no, series_id,
    CASE WHEN regexp_full_match(day_text, '\d{4}-\d\d-\d\d')
         THEN try_cast(day_text AS DATE) END AS settlement_date,
    $whole_number(period_text) AS settlement_period,
    $iso_time(time_text) AS ts,
    $number(value_text) AS demand_mw
FROM (
    SELECT *, item ->> 'settlementDate' AS day_text, item ->> 'settlementPeriod' AS period_text,
        item ->> 'time' AS time_text, item ->> 'value' AS value_text
    FROM $feed_elements WHERE feed = 'balancing'
)
