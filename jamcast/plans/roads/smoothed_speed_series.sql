WITH spans AS (
    SELECT *, date_diff('minute', bucket_ts, lead(bucket_ts) OVER series) AS distance,
           lead(avg_speed) OVER series AS next_speed
    FROM buckets WINDOW series AS (PARTITION BY monitor_id ORDER BY bucket_ts)
),
minutes AS (
    SELECT monitor_id, bucket_ts, avg_speed AS speed, false AS filled FROM buckets
    UNION ALL
    SELECT monitor_id, bucket_ts + to_minutes(step),
           (avg_speed * (distance - step) + next_speed * step) / distance, true
    FROM (SELECT *, unnest(range(1, distance)) AS step FROM spans WHERE distance <= 6)
)
SELECT *,
       avg(speed) OVER (PARTITION BY monitor_id ORDER BY bucket_ts RANGE INTERVAL 4 MINUTE PRECEDING) AS smoothed_speed
FROM minutes
