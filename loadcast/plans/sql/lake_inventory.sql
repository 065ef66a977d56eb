SELECT lake_zone, count(object_path) AS object_count,
    coalesce(sum(size_bytes) / 1048576, 0) AS total_mib,
    list_filter(list(object_path ORDER BY object_path), lambda x: x IS NOT NULL)[:3]
        AS sample_paths,
    list_filter(list(size_bytes / 1048576 ORDER BY object_path), lambda x: x IS NOT NULL)[:3]
        AS sample_mib
FROM (VALUES ('raw'), ('processed'), ('features'), ('models'), ('predictions')) zones(lake_zone)
LEFT JOIN lake_objects ON starts_with(object_path, lake_zone || '/')
GROUP BY lake_zone
