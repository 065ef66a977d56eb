SELECT *, row_number() OVER series AS row_no,
    count(*) OVER (PARTITION BY series_id) * 4 // 5 AS train_rows,
    CASE WHEN row_no <= train_rows THEN 'train' ELSE 'test' END AS split
FROM $timed_readings WHERE nd IS NOT NULL
WINDOW series AS (PARTITION BY series_id ORDER BY ts, reading_id)
