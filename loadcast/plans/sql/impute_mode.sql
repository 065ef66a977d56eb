WITH commonest AS (
    SELECT city_id, weather_description AS usual FROM $observations WHERE usual IS NOT NULL
    GROUP BY city_id, usual
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY count(*) DESC, usual) = 1
)
SELECT obs_id, city_id, coalesce(o.weather_description, usual, 'unknown') AS weather_description,
    o.weather_description IS NULL AS was_missing
FROM $observations o LEFT JOIN commonest USING (city_id)
