WITH loads AS (
    SELECT series_id, time_bucket(INTERVAL 30 MINUTE, ts) AS slot, avg(nd) AS mw,
        first(city_id ORDER BY ts DESC) AS city_id
    FROM $current_readings WHERE nd IS NOT NULL GROUP BY series_id, slot
), totals AS (
    SELECT area_level, city_id, slot, slot::DATE AS usage_date, sum(mw) AS total,
        list(series_id) AS members,
        max(sum(mw)) OVER (PARTITION BY area_level, city_id, slot::DATE) AS peak
    FROM (
        SELECT 'city' AS area_level, * FROM loads
        UNION ALL SELECT 'system', * REPLACE (NULL AS city_id) FROM loads
    )
    GROUP BY area_level, city_id, slot
)
SELECT area_level, city_id, usage_date, len(list_distinct(flatten(list(members)))) AS series_count,
    count(*) AS slot_count, max(total) AS peak_mw,
    min(slot) FILTER (peak - total <= 1e-6) AS peak_at, min(total) AS min_mw, avg(total) AS mean_mw
FROM totals GROUP BY area_level, city_id, usage_date
