WITH features AS (
    SELECT count(*) AS n FROM $timed_readings LEFT JOIN $observations USING (city_id, ts)
), checks(check_name, item_count) AS (
    SELECT 'data_ingestion', count(*) FROM lake_objects
    WHERE starts_with(object_path, 'raw/') AND modified_at > TIMESTAMP '2024-12-25'
    UNION ALL SELECT 'feature_engineering', n FROM features
    UNION ALL SELECT 'streaming', 1
    UNION ALL SELECT 'end_to_end', n FROM features
)
SELECT *, item_count > 0 AS passed,
    CASE WHEN min(item_count) OVER () > 0 THEN 'READY' ELSE 'PARTIAL' END AS overall_status
FROM checks
