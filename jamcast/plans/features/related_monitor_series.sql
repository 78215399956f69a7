SELECT target_id, pos, monitor_id, bucket_ts, vehicle_count, avg_speed
FROM places JOIN buckets USING (monitor_id) WHERE bucket_ts::DATE = DATE '2025-03-10'
