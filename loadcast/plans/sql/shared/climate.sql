SELECT * FROM (
    SELECT city_id, avg(temperature_c) AS temperature, avg(humidity_percent) AS humidity,
        avg(pressure_hpa) AS pressure, avg(wind_speed_ms) AS wind_speed,
        avg(hdd) AS hdd, avg(cdd) AS cdd
    FROM $observations GROUP BY city_id
) FULL JOIN (
    SELECT city_id, avg(carbon_intensity_actual) AS carbon_intensity_actual,
        avg(carbon_intensity_forecast) AS carbon_intensity_forecast
    FROM $intervals GROUP BY city_id
) USING (city_id)
