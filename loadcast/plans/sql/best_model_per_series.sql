SELECT *,
    row_number() OVER (
        PARTITION BY series_id
        ORDER BY round(mae, 6),
            list_position(['random_forest', 'gradient_boost', 'linear_regression'], model_name),
            model_name
    ) AS model_rank,
    model_rank = 1 AS is_best
FROM (
    SELECT series_id, model_name, count(*) AS pair_count, avg(abs(miss)) AS mae,
        sqrt(avg(miss * miss)) AS rmse
    FROM $graded_predictions GROUP BY ALL
)
