WITH RECURSIVE slow AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY bucket_ts, monitor_id) AS id FROM buckets WHERE avg_speed < 40
),
touching AS MATERIALIZED (
    SELECT a.id, b.id AS next_id
    FROM (SELECT *, unnest([-1, 1]) AS step FROM slow) a
    JOIN slow b ON b.monitor_id = a.monitor_id AND b.bucket_ts = a.bucket_ts + to_minutes(step)
    UNION ALL
    SELECT a.id, b.id
    FROM slow a JOIN neighbours ON one = a.monitor_id JOIN slow b ON b.monitor_id = other AND b.bucket_ts = a.bucket_ts
),
jams (id, jam) USING KEY (id) AS (
    SELECT id, id FROM slow
    UNION ALL
    SELECT next_id, min(changed.jam)
    FROM jams changed JOIN touching USING (id) JOIN recurring.jams known ON known.id = next_id
    WHERE changed.jam < known.jam GROUP BY next_id
)
SELECT arg_min(monitor_id, id) AS origin_id, min(bucket_ts) AS start_ts, max(bucket_ts) AS end_ts,
       count(DISTINCT monitor_id) AS n_monitors, count(*) AS n_buckets,
       sum(slow.vehicle_count)::BIGINT AS vehicle_count, min(avg_speed) AS min_speed
FROM slow JOIN jams USING (id) GROUP BY jam
