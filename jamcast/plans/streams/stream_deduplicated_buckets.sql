SELECT monitor_id, date_trunc('minute', received_at) + INTERVAL 1 MINUTE AS bucket_ts,
       sum(speed)::BIGINT AS speed_sum, count(*) AS vehicle_count
FROM (SELECT DISTINCT ON (message_id) * FROM valid_messages) GROUP BY ALL HAVING sum(speed) > 0
