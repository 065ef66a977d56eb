SELECT prediction_id, series_id,
    row_number() OVER (PARTITION BY series_id ORDER BY ts DESC, prediction_id DESC) AS recency_rank,
    ts, predicted_demand, temperature, (isodow(ts) > 5)::INT AS is_weekend
FROM $predictions WHERE ts IS NOT NULL QUALIFY recency_rank <= 20
