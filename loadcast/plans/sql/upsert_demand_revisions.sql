SELECT series_id, ts, nd, version_at, origin
FROM (
    SELECT series_id, ts, nd, loaded_at AS version_at, 'lake' AS origin, reading_id AS id,
        0 AS place
    FROM $readings
    UNION ALL SELECT series_id, ts, nd, fetched_at, 'feed', page_id, record_no FROM $demand_records
)
WHERE series_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY series_id, ts ORDER BY version_at DESC, origin = 'feed' DESC, id DESC, place DESC
) = 1
