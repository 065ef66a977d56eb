WITH pages AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS document,
        CASE feed WHEN 'weather' THEN 1
                  WHEN 'demand' THEN json_array_length(document, '$.result.records')
                  ELSE json_array_length(document, '$.data') END AS listed
    FROM feed_pages
), judged AS (
    SELECT *, CASE
        WHEN feed NOT IN ('demand', 'balancing', 'weather', 'carbon') THEN 'unknown_feed'
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN document IS NULL THEN 'bad_json'
        WHEN coalesce(listed, 0) = 0 THEN 'no_records'
        WHEN feed <> 'weather' THEN 'ok'
        WHEN list_count(json_extract_string(document, [
            '$.main.temp', '$.main.humidity', '$.main.pressure', '$.weather[0].description'
        ])) < 4 THEN 'incomplete'
        WHEN city_id IN (SELECT city_id FROM cities) THEN 'ok'
        ELSE 'unknown_city' END AS verdict
    FROM pages
)
SELECT page_id, feed, verdict, (CASE WHEN verdict = 'ok' THEN listed ELSE 0 END)::INT
    AS record_count
FROM judged
