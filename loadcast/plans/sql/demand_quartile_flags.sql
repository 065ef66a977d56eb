SELECT reading_id, series_id, nd, q25, q75,
    CASE WHEN n > 100 THEN if(nd < q25, 1, 0) END AS demand_low,
    CASE WHEN n > 100 THEN if(nd > q75, 1, 0) END AS demand_high
FROM $readings JOIN (
    SELECT series_id, count(*) AS n, quantile_cont(nd, 0.25) AS q25, quantile_cont(nd, 0.75) AS q75
    FROM $readings GROUP BY series_id
) USING (series_id)
