SELECT reading_id, series_id, settlement_date, settlement_period,
    $london_midnight(settlement_date) + to_minutes((settlement_period::BIGINT - 1) * 30)
        AS utc_start,
    date_diff('minute', $london_midnight(settlement_date), $london_midnight(next_day)) // 30
        AS periods_in_day,
    coalesce(settlement_period BETWEEN 1 AND periods_in_day, false) AS in_range
FROM (SELECT *, settlement_date + 1 AS next_day FROM $readings)
