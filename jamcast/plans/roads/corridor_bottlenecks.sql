SELECT target_id, bucket_ts, count(*) AS n_reporting, count(*) FILTER (avg_speed < 40) AS n_congested,
       sum(speed_sum) / sum(vehicle_count) AS corridor_speed,
       first(monitor_id ORDER BY avg_speed, pos) AS slowest_id, min(avg_speed) AS slowest_speed
FROM listed JOIN buckets USING (monitor_id) GROUP BY ALL
