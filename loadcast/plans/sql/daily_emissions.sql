SELECT series_id, datetime_from::DATE AS usage_date, count(*) AS slot_count,
    count(intensity) AS covered_slots, sum(energy) AS energy_mwh,
    sum(energy * intensity / 1000) AS emissions_tonnes
FROM (
    SELECT series_id, city_id, time_bucket(INTERVAL 30 MINUTE, ts) AS datetime_from,
        avg(nd) * 0.5 AS energy
    FROM $current_readings WHERE nd IS NOT NULL GROUP BY ALL
) LEFT JOIN (
    SELECT *, coalesce(carbon_intensity_actual, carbon_intensity_forecast) AS intensity
    FROM $current_intervals
) USING (city_id, datetime_from)
GROUP BY ALL
