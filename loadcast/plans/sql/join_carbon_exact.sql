SELECT reading_id, interval_id, series_id, ts, nd,
    carbon_intensity_forecast, carbon_intensity_actual, carbon_intensity_index
FROM $readings r LEFT JOIN $intervals c ON r.city_id = c.city_id AND ts = datetime_from
