SELECT split_part(object_path, '/', 2) AS site, object_path, size_bytes, modified_at,
    count(*) OVER (PARTITION BY site) AS version_count
FROM lake_objects
WHERE site <> '' AND starts_with(object_path, 'models/' || site || '/models/best_model_')
QUALIFY row_number() OVER (PARTITION BY site ORDER BY modified_at DESC, object_path) = 1
