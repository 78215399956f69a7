SELECT monitor_id, bucket_ts, bucket_ts::DATE AS bucket_date, speed_sum, vehicle_count,
       speed_sum / vehicle_count AS avg_speed, least(floor(avg_speed / 10), 6)::INTEGER AS speed_class
FROM reading_minutes WHERE speed_sum > 0
