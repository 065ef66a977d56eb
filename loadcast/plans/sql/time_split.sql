SELECT reading_id, series_id, ts, split,
    CASE WHEN split = 'train' THEN ntile(5) OVER (PARTITION BY series_id, split ORDER BY row_no) END
        AS fold
FROM $split_examples
