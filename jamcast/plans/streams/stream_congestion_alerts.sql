WITH turns AS (
    SELECT monitor_id, bucket_ts, if(speed_sum / vehicle_count >= 40, 'clear', 'congested') AS verdict,
           speed_sum / vehicle_count AS avg_speed
    FROM arrival_buckets
    QUALIFY verdict != lag(verdict, 1, 'clear') OVER (PARTITION BY monitor_id ORDER BY bucket_ts)
)
SELECT *, lag(bucket_ts) OVER (PARTITION BY monitor_id ORDER BY bucket_ts) AS previous_alert_ts FROM turns
