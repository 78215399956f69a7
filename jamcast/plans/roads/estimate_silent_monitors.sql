WITH RECURSIVE speeds (monitor_id, bucket_ts, estimated_speed, hops, n_sources) USING KEY (monitor_id, bucket_ts) AS (
    SELECT monitor_id, bucket_ts, avg_speed, 0, 0::BIGINT FROM buckets
    UNION ALL
    SELECT other, source.bucket_ts, avg(source.estimated_speed), max(source.hops) + 1, count(*)
    FROM speeds source JOIN neighbours ON one = source.monitor_id
    ANTI JOIN recurring.speeds known ON known.monitor_id = other AND known.bucket_ts = source.bucket_ts
    GROUP BY other, source.bucket_ts
)
SELECT * FROM speeds WHERE hops > 0
