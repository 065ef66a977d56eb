SELECT series_id, count(*) AS total_predictions, avg(predicted_demand) AS mean_predicted_demand,
    max(predicted_demand) AS max_predicted_demand, max(ts) AS last_ts, count(miss) AS pair_count,
    avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM (SELECT *, predicted_demand - actual_demand AS miss FROM $predictions)
GROUP BY series_id
