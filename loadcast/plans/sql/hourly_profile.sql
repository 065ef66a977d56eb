SELECT series_id, hour(ts) AS hour, count(predicted_demand) AS prediction_count,
    avg(predicted_demand) AS average_demand
FROM $predictions WHERE ts IS NOT NULL GROUP BY ALL
