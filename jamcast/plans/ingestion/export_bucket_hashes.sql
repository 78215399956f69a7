SELECT strftime(stamp, '%Y%m%d_') || monitor_id AS hash_key, count(*)::INTEGER AS n_fields,
       '{' || string_agg(printf('"%s":"%d_%d"', strftime(stamp, '%H%M'), speed_sum, vehicle_count), ',' ORDER BY stamp)
           || '}' AS entries
FROM (SELECT *, bucket_ts + INTERVAL 1 MINUTE AS stamp FROM reading_minutes WHERE speed_sum > 0)
GROUP BY ALL
