WITH chosen AS (
    SELECT *,
        fields[coalesce(
            list_position(header, 'temperature'), list_position(header, 'temperature_c'),
            list_position(header, 'temp'), list_position(header, 'Temperature'))] AS t,
        fields[coalesce(
            list_position(header, 'humidity'), list_position(header, 'humidity_percent'),
            list_position(header, 'Humidity'))] AS h,
        fields[coalesce(
            list_position(header, 'pressure'), list_position(header, 'pressure_hpa'),
            list_position(header, 'Pressure'))] AS p,
        fields[coalesce(
            list_position(header, 'wind_speed'), list_position(header, 'wind_speed_ms'),
            list_position(header, 'WindSpeed'))] AS w
    FROM $upload_lines WHERE folder = 'weather_archive'
)
SELECT upload_id, line_no, city_id, $number(t) AS temperature, $number(h) AS humidity,
    $number(p) AS pressure, $number(w) AS wind_speed
FROM chosen
