WITH old_buckets AS (
    SELECT * FROM typed_writes WHERE written_at < TIMESTAMP '2025-03-10 23:30:00'
    QUALIFY write_id = max(write_id) OVER (PARTITION BY hash_key, hash_field) AND avg_speed IS NOT NULL
),
old_examples AS (
    SELECT target_id, own.bucket_ts AS anchor_ts, least(floor(own.avg_speed / 10), 6) AS label,
           list(coalesce(b.avg_speed, -59) ORDER BY feature_index) AS features
    FROM slots s JOIN old_buckets own ON own.monitor_id = s.target_id
    LEFT JOIN old_buckets b ON b.monitor_id = s.monitor_id AND b.bucket_ts = own.bucket_ts - to_minutes(lag)
    GROUP BY ALL
)
SELECT target_id, anchor_ts,
       CASE WHEN o.label IS NULL THEN 'inserted' WHEN n.label IS NULL THEN 'deleted' ELSE 'updated' END AS action,
       n.label, n.features
FROM old_examples o FULL JOIN examples n USING (target_id, anchor_ts)
WHERE o.label IS DISTINCT FROM n.label OR o.features IS DISTINCT FROM n.features
