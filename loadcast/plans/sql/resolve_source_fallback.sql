WITH offers(data_role, owner_id, chosen_source, preference) AS (
    SELECT 'demand', series_id, 'demand_readings', 1 FROM $readings
    UNION ALL SELECT 'weather', city_id, 'weather_obs', 1 FROM $observations
    UNION ALL SELECT 'carbon', city_id, 'carbon_intervals', 1 FROM $intervals
    UNION ALL SELECT 'demand', series_id, folder, 2
    FROM $upload_lines WHERE folder = 'energy_sample'
    UNION ALL SELECT 'weather', city_id, folder, 2
    FROM $upload_lines WHERE folder = 'weather_archive'
)
SELECT data_role, owner_id, chosen_source, count(*) AS record_count
FROM offers WHERE owner_id IS NOT NULL
GROUP BY data_role, owner_id, chosen_source, preference
QUALIFY preference = min(preference) OVER (PARTITION BY data_role, owner_id)
