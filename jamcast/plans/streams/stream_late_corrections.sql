SELECT monitor_id, date_trunc('minute', ts) AS bucket_ts, sum(speed)::BIGINT AS speed_sum, count(*) AS vehicle_count,
       count(*) FILTER (received_at >= date_trunc('minute', ts) + INTERVAL 2 MINUTE) AS n_late,
       max(received_at) AS last_received_at
FROM valid_messages WHERE ts IS NOT NULL GROUP BY ALL HAVING sum(speed) > 0
