WITH slots AS (
    SELECT series_id, time_bucket(INTERVAL 30 MINUTE, ts) AS slot_start, count(nd) AS n,
        avg(nd) AS mean
    FROM $current_readings GROUP BY ALL
), grid AS (
    SELECT series_id,
        unnest(generate_series(min(slots.slot_start), max(slots.slot_start), INTERVAL 30 MINUTE))
            AS slot_start
    FROM slots GROUP BY series_id
)
SELECT series_id, slot_start, coalesce(n, 0) AS value_count,
    last_value(mean IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY slot_start) AS nd,
    mean IS NULL AND nd IS NOT NULL AS is_filled
FROM grid LEFT JOIN slots USING (series_id, slot_start)
