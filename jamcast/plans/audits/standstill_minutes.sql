SELECT s.monitor_id, s.bucket_ts, s.speed_sum, s.vehicle_count,
       if(s.all_zero, 'standstill', 'negative_speeds') AS cause,
       m.bucket_ts AS last_moving_ts, m.speed_sum / m.vehicle_count AS last_moving_speed
FROM (FROM reading_minutes WHERE speed_sum <= 0) s
ASOF LEFT JOIN (FROM reading_minutes WHERE speed_sum > 0) m ON m.monitor_id = s.monitor_id AND s.bucket_ts > m.bucket_ts
