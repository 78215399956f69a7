SELECT monitor_id, bucket_ts, r.speed_sum AS received_sum, r.vehicle_count AS received_count,
       s.speed_sum AS stored_sum, s.vehicle_count AS stored_count,
       CASE WHEN stored_sum IS NULL THEN 'not_stored' WHEN received_sum IS NULL THEN 'not_received'
            ELSE 'differs' END AS finding
FROM arrival_buckets r FULL JOIN buckets s USING (monitor_id, bucket_ts)
WHERE bucket_ts > (SELECT min(received_at) FROM messages) AND bucket_ts <= (FROM latest)
  AND bucket_ts - INTERVAL 1 MINUTE <= (SELECT max(received_at) FROM messages)
  AND bucket_ts >= (SELECT min(bucket_ts) FROM buckets)
  AND (received_sum IS DISTINCT FROM stored_sum OR received_count IS DISTINCT FROM stored_count)
