SELECT monitor_id, bucket_ts, speed_sum, vehicle_count FROM arrival_buckets
