SELECT reading_id, ts,
    (SELECT min(holiday_date) FROM public_holidays WHERE holiday_date >= day) - day
        AS days_to_holiday,
    (EXISTS (FROM school_terms WHERE day BETWEEN starts_on AND ends_on))::INT AS is_school_term
FROM (SELECT *, ts::DATE AS day FROM $timed_readings)
