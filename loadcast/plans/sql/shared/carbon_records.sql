SELECT page_id, record_no, city_id,
    $iso_time(from_text) AS datetime_from,
    $iso_time(to_text) AS datetime_to,
    (item ->> '$.intensity.forecast')::DOUBLE AS carbon_intensity_forecast,
    (item ->> '$.intensity.actual')::DOUBLE AS carbon_intensity_actual,
    item ->> '$.intensity.index' AS carbon_intensity_index
FROM (
    SELECT *, item ->> 'from' AS from_text, item ->> 'to' AS to_text
    FROM $feed_elements WHERE feed = 'carbon'
)
