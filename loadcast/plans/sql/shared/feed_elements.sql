SELECT * EXCLUDE (body, items), unnest(items) AS item, generate_subscripts(items, 1) AS record_no
FROM (
    SELECT *,
        CASE WHEN feed = 'demand' THEN json_extract(body, '$.result.records[*]')
             ELSE json_extract(body, '$.data[*]') END AS items
    FROM $answered_pages
)
