SELECT series_id, 'demand_readings' AS chosen_source, ts, nd FROM $readings
UNION ALL
SELECT DISTINCT series_id, 'energy_sample', ts, demand_current
FROM $demand_lines
WHERE series_id NOT IN (SELECT series_id FROM demand_readings) AND series_id IS NOT NULL
