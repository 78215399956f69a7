SELECT monitor_id, bucket_ts, vehicle_count, avg_speed, if(avg_speed >= 40, 'clear', 'congested') AS verdict,
       date_diff('minute', bucket_ts, (FROM latest)) AS minutes_stale
FROM buckets QUALIFY bucket_ts = max(bucket_ts) OVER (PARTITION BY monitor_id)
