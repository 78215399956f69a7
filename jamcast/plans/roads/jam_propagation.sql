WITH onsets AS (
    SELECT monitor_id, bucket_ts FROM successive_buckets WHERE avg_speed < 40 AND previous_speed >= 40
),
matched AS (
    SELECT target_id, l.monitor_id, own.bucket_ts, min(date_diff('minute', earlier.bucket_ts, own.bucket_ts)) AS warning
    FROM listed l JOIN onsets own ON own.monitor_id = target_id
    LEFT JOIN onsets earlier
        ON earlier.monitor_id = l.monitor_id AND date_diff('minute', earlier.bucket_ts, own.bucket_ts) BETWEEN 1 AND 10
    WHERE l.monitor_id != target_id GROUP BY ALL
)
SELECT target_id, monitor_id, count(*) AS n_onsets, count(warning) AS n_preceded, avg(warning) AS mean_lead_minutes
FROM matched GROUP BY ALL
