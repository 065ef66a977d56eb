SELECT series_id, count(*) AS day_count,
    CASE WHEN max(x) - min(x) > 1e-6 THEN regr_slope(y, x) END AS mw_per_degree,
    CASE WHEN max(x) - min(x) > 1e-6 THEN regr_intercept(y, x) END AS base_load
FROM (SELECT series_id, city_id, ts::DATE AS day, avg(nd) AS y FROM $readings GROUP BY ALL)
JOIN (SELECT city_id, ts::DATE AS day, avg(hdd) AS x FROM $observations GROUP BY ALL)
    USING (city_id, day)
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY series_id
