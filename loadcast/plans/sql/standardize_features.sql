WITH features AS (
    SELECT reading_id, series_id, split, lag(nd, 1) OVER series AS z_lag_1h,
        lag(nd, 24) OVER series AS z_lag_24h, hour(ts)::DOUBLE AS z_hour,
        (isodow(ts) > 5)::DOUBLE AS z_is_weekend
    FROM $split_examples
    WINDOW series AS (PARTITION BY series_id ORDER BY row_no)
)
SELECT reading_id, series_id, split,
    (COLUMNS('^z_.*') - avg(COLUMNS('^z_.*')) FILTER (split = 'train') OVER ())
        / coalesce(nullif(stddev_pop(COLUMNS('^z_.*')) FILTER (split = 'train') OVER (), 0), 1)
            AS "\0"
FROM features
