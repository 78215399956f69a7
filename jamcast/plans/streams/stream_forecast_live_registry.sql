WITH published AS (
    SELECT target_id, cut, coefficients,
           'models/' || target_id || strftime(timezone('UTC', trained_at), '_%Y%m%d%H%M%S') AS path
    FROM candidate_models, generate_series(TIMESTAMP '2025-03-11 00:15:00', TIMESTAMP '2025-03-11 00:45:00',
                                           INTERVAL 15 MINUTE) cuts(cut)
    WHERE accuracy > 0.6 AND NOT isnan(accuracy) AND coefficients IS NOT NULL AND timezone('UTC', trained_at) < cut
    QUALIFY row_number() OVER (PARTITION BY target_id, cut ORDER BY trained_at DESC, run_id DESC) = 1
),
due AS (
    SELECT DISTINCT target_id, bucket_ts AS stamp FROM listed JOIN arrival_buckets USING (monitor_id)
),
inputs AS (
    SELECT target_id, stamp, list(coalesce(speed_sum / vehicle_count, -59) ORDER BY feature_index) AS features
    FROM due JOIN slots s USING (target_id)
    LEFT JOIN arrival_buckets b ON b.monitor_id = s.monitor_id AND b.bucket_ts = stamp - to_minutes(lag - 1)
    GROUP BY ALL
),
usable AS MATERIALIZED (
    SELECT i.*, path, coefficients
    FROM inputs i ASOF JOIN published p ON p.target_id = i.target_id AND stamp > cut
    JOIN sound_weights USING (coefficients)
    WHERE n_features = len(features)
),
scored AS (
    SELECT target_id, stamp, path, [list_dot_product(weights, features) FOR weights IN coefficients] AS scores
    FROM usable
)
SELECT target_id, stamp + INTERVAL 1 MINUTE AS anchor_ts, path AS model_path,
       list_position(scores, list_max(scores)) - 1 AS predicted_class,
       CASE WHEN predicted_class > 3 THEN 'clear' WHEN predicted_class <= 3 THEN 'congested' END AS verdict
FROM due LEFT JOIN scored USING (target_id, stamp)
