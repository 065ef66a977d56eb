SELECT model_name, ts::DATE AS forecast_date, count(*) AS prediction_count,
    count(nd) AS settled_count,
    avg(predicted_demand - nd) AS bias, avg(abs(predicted_demand - nd)) AS mae,
    sqrt(avg(pow(predicted_demand - nd, 2))) AS rmse
FROM $predictions LEFT JOIN $current_readings USING (series_id, ts)
WHERE ts IS NOT NULL AND predicted_demand IS NOT NULL
GROUP BY ALL
