SELECT page_id, city_id, fetched_at AS ts, city, latitude, longitude,
    (body ->> '$.main.temp')::DOUBLE AS temperature_c,
    (body ->> '$.main.humidity')::DOUBLE AS humidity_percent,
    (body ->> '$.main.pressure')::DOUBLE AS pressure_hpa,
    coalesce((body ->> '$.wind.speed')::DOUBLE, 0) AS wind_speed_ms,
    coalesce((body ->> '$.wind.deg')::DOUBLE, 0) AS wind_direction_deg,
    coalesce((body ->> '$.clouds.all')::DOUBLE, 0) AS cloud_cover_percent,
    body ->> '$.weather[0].description' AS weather_description,
    coalesce((body ->> '$.visibility')::DOUBLE, 0) AS visibility_m
FROM $answered_pages JOIN cities USING (city_id)
WHERE feed = 'weather' AND weather_description IS NOT NULL
    AND temperature_c + humidity_percent + pressure_hpa IS NOT NULL
