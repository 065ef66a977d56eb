SELECT city_id, bands[1] AS actual_band, count(*) AS interval_count,
    count(*) FILTER (bands[1] = bands[2]) AS band_hits,
    avg(miss) AS mean_error, avg(abs(miss)) AS mean_abs_error, max(abs(miss)) AS max_abs_error
FROM (
    SELECT city_id, carbon_intensity_actual - carbon_intensity_forecast AS miss,
        [CASE WHEN x < 200 THEN 'low' WHEN x < 300 THEN 'medium' ELSE 'high' END
         FOR x IN [carbon_intensity_actual, carbon_intensity_forecast]] AS bands
    FROM $current_intervals
)
WHERE miss IS NOT NULL GROUP BY city_id, actual_band
