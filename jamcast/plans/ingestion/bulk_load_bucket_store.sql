SELECT strftime(stamp, '%Y%m%d_') || monitor_id AS hash_key, strftime(stamp, '%H%M') AS hash_field,
       speed_sum || '_' || vehicle_count AS hash_value
FROM (SELECT *, bucket_ts + INTERVAL 1 MINUTE AS stamp FROM reading_minutes WHERE speed_sum > 0)
