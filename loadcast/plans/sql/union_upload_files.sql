WITH names AS (
    SELECT owner, column_name, count(*) AS file_count
    FROM (
        SELECT {'folder': folder, 'series_id': series_id, 'city_id': city_id} AS owner,
            unnest(header) AS column_name
        FROM $upload_files
    ) GROUP BY ALL
), layouts AS (
    SELECT owner, list(column_name ORDER BY column_name) AS layout FROM names GROUP BY owner
), united AS (
    SELECT DISTINCT owner, layout,
        [nullif(fields[list_position(header, name)], '') FOR name IN layout] AS cells
    FROM $upload_lines
    JOIN layouts
        ON owner IS NOT DISTINCT FROM {'folder': folder, 'series_id': series_id, 'city_id': city_id}
)
SELECT names.owner.folder, names.owner.series_id, names.owner.city_id, column_name, file_count,
    count(cells) AS record_count, count(cells[list_position(layout, column_name)]) AS filled_count
FROM names LEFT JOIN united ON names.owner IS NOT DISTINCT FROM united.owner
GROUP BY ALL
