WITH numbered AS (
    SELECT *, bucket_ts - to_minutes(row_number() OVER (PARTITION BY monitor_id ORDER BY bucket_ts)) AS run
    FROM buckets WHERE avg_speed < 40
),
runs AS (
    SELECT monitor_id, min(bucket_ts) AS start_ts, max(bucket_ts) AS end_ts, count(*) AS n_minutes,
           sum(n.vehicle_count)::BIGINT AS vehicle_count, sum(speed_sum) / sum(n.vehicle_count) AS avg_speed,
           min(n.avg_speed) AS min_speed
    FROM numbered n GROUP BY monitor_id, run
)
SELECT runs.*, b.bucket_ts IS NOT NULL AS cleared
FROM runs LEFT JOIN buckets b ON b.monitor_id = runs.monitor_id AND b.bucket_ts = end_ts + INTERVAL 1 MINUTE
