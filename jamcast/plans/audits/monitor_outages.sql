WITH silences AS (
    SELECT monitor_id, bucket_ts + INTERVAL 1 MINUTE AS start_ts,
           coalesce(lead(bucket_ts) OVER series - INTERVAL 1 MINUTE, (FROM latest)) AS end_ts
    FROM buckets WINDOW series AS (PARTITION BY monitor_id ORDER BY bucket_ts)
)
SELECT *, date_diff('minute', start_ts, end_ts) + 1 AS n_minutes, end_ts = (FROM latest) AS ongoing,
       (SELECT count(*) FROM listed WHERE listed.monitor_id = silences.monitor_id) AS n_targets
FROM silences WHERE n_minutes >= 5
