SELECT * EXCLUDE (parsed), parsed[1] AS header, parsed[2:] AS lines
FROM (
    SELECT upload_id, folder, series_id, city_id,
        [
            [
                CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
                FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
            ]
            FOR line IN regexp_split_to_array(file_text, '\r?\n') IF line <> ''
        ] AS parsed
    FROM csv_uploads WHERE ends_with(file_name, '.csv')
)
WHERE list_max([len(line) FOR line IN parsed]) = len(parsed[1])
