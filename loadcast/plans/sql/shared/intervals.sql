SELECT DISTINCT * REPLACE (
    $known(carbon_intensity_forecast) AS carbon_intensity_forecast,
    $known(carbon_intensity_actual) AS carbon_intensity_actual
)
FROM carbon_intervals
