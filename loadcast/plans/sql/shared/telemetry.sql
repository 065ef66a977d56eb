SELECT DISTINCT
    record_id, source_name, arrived_at,
    $iso_time(event_time) AS ts,
    $known(temperature) AS temperature,
    $known(demand) AS demand
FROM stream_records
