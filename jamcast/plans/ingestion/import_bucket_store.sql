SELECT monitor_id, bucket_ts, speed_sum, vehicle_count, avg_speed, write_id FROM buckets
