SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body)
FROM feed_pages WHERE http_status = 200
