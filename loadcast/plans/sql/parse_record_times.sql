SELECT record_id, ts, strftime(ts, '%Y-%m-%d %H:%M:%S') AS report_time,
    strftime(ts, '%Y%m%d_%H%M%S') AS run_stamp, strftime(ts, 'year=%Y/month=%m/day=%d') AS folder
FROM $telemetry
