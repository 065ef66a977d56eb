SELECT obs_id, hdd, cdd, t + 0.5 * (h - 50) / 100 * t AS heat_index,
    CASE WHEN t < 10 THEN t - 0.5 * w ELSE t END AS wind_chill,
    if(t < 0, 1, 0) AS temp_extreme_cold, if(t > 30, 1, 0) AS temp_extreme_hot,
    if(t BETWEEN 18 AND 22, 1, 0) AS temp_comfortable,
    if(w < 2, 1, 0) AS wind_calm, if(w > 15, 1, 0) AS wind_strong,
    if(h < 30, 1, 0) AS humidity_low, if(h > 80, 1, 0) AS humidity_high,
    if(p < 1000, 1, 0) AS pressure_low, if(p > 1020, 1, 0) AS pressure_high
FROM (
    SELECT *, temperature_c AS t, humidity_percent AS h, pressure_hpa AS p, wind_speed_ms AS w
    FROM $observations
)
