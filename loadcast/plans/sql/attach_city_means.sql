SELECT * FROM (SELECT reading_id, city_id FROM $readings) LEFT JOIN $climate USING (city_id)
