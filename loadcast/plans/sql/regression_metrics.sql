SELECT model_name, count(*) AS pair_count, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
    $r_squared AS r2
FROM $graded_predictions GROUP BY model_name
