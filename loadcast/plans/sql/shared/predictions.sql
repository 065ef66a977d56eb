SELECT DISTINCT * REPLACE (
    coalesce(model_name, 'unknown') AS model_name,
    $known(actual_demand) AS actual_demand,
    $known(predicted_demand) AS predicted_demand,
    $known(temperature) AS temperature
)
FROM prediction_log
