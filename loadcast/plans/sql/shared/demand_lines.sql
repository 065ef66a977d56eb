WITH chosen AS (
    SELECT *,
        [name FOR name
            IN ['datetime', 'timestamp', 'SETTLEMENT_DATE', 'time', 'date', 'datetime_from']
         IF list_contains(header, name)][1] AS time_column,
        [name FOR name
            IN ['ND', 'TSD', 'ENGLAND_WALES_DEMAND', 'demand_mw', 'value', 'demand', 'Demand']
         IF list_contains(header, name)][1] AS demand_column,
        fields[list_position(header, time_column)] AS time_text,
        fields[list_position(header, demand_column)] AS demand_text
    FROM $upload_lines WHERE folder = 'energy_sample'
)
SELECT upload_id, line_no, series_id, time_column, demand_column,
    CASE WHEN time_column IS NULL THEN TIMESTAMP '2024-01-01' + to_hours(line_no - 1)
         ELSE $iso_time(time_text) END AS ts,
    $number(demand_text) AS demand_current
FROM chosen
