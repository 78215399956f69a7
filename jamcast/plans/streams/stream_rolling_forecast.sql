WITH due AS (
    SELECT DISTINCT target_id, bucket_ts + INTERVAL 1 MINUTE AS anchor_ts
    FROM listed JOIN arrival_buckets USING (monitor_id)
),
inputs AS (
    SELECT target_id, anchor_ts, count_if(speed_sum IS NULL)::INTEGER AS n_missing,
           list(coalesce(speed_sum / vehicle_count, -59) ORDER BY feature_index) AS features
    FROM due JOIN slots s USING (target_id)
    LEFT JOIN arrival_buckets b ON b.monitor_id = s.monitor_id AND b.bucket_ts = anchor_ts - to_minutes(lag)
    GROUP BY ALL
)
SELECT target_id, anchor_ts, n_missing, list_position(scores, list_max(scores)) - 1 AS predicted_class,
       if(predicted_class > 3, 'clear', 'congested') AS verdict
FROM (
    SELECT *, [list_dot_product(weights, features) FOR weights IN coefficients] AS scores
    FROM inputs JOIN current_models USING (target_id)
)
