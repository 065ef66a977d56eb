SELECT segments[2] AS site, segments[3] AS dataset, count(*) AS object_count,
    count(*) FILTER (modified_at > TIMESTAMP '2024-12-25') AS recent_count,
    max(modified_at) AS last_modified, recent_count > 0 AS is_fresh
FROM (SELECT *, string_split(object_path, '/') AS segments FROM lake_objects)
WHERE len(segments) >= 4 AND segments[1] = 'raw'
GROUP BY site, dataset
