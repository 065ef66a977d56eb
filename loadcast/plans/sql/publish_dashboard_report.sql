WITH logged AS $predictions, summary AS (
    SELECT series_id, model_name, count(*) AS total_predictions,
        avg(predicted_demand) AS mean_predicted_demand,
        min(predicted_demand) AS min_predicted_demand,
        max(predicted_demand) AS max_predicted_demand,
        stddev_samp(predicted_demand) AS std_predicted_demand,
        coalesce((
            list({'datetime': strftime(ts, '%Y-%m-%d %H:%M:%S'),
                'predicted_demand': predicted_demand}
                 ORDER BY ts, prediction_id) FILTER (ts IS NOT NULL)
        )[-100:], []) AS time_series
    FROM logged GROUP BY ALL
), hourly AS (
    SELECT series_id, model_name, list(hour ORDER BY hour) AS hours,
        list(mean ORDER BY hour) AS means
    FROM (
        SELECT series_id, model_name, hour(ts)::INT AS hour, avg(predicted_demand) AS mean
        FROM logged WHERE ts IS NOT NULL GROUP BY ALL
    ) GROUP BY ALL
), grades AS (
    SELECT series_id, model_name, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
        $r_squared AS r2
    FROM $graded_predictions GROUP BY ALL
)
SELECT summary.*, coalesce(hours, []) AS hours, coalesce(means, []) AS average_demand, mae, rmse, r2
FROM summary
LEFT JOIN hourly USING (series_id, model_name)
LEFT JOIN grades USING (series_id, model_name)
