-- DuckDB reads a repeated local time as the later instant, and moves a skipped one, which then reads back differently.
WITH local_buckets AS (
    SELECT monitor_id, shown, arg_max(avg_speed, recency) AS avg_speed
    FROM (
        SELECT monitor_id, bucket_ts AS shown, avg_speed, '-infinity'::TIMESTAMP AS recency FROM buckets
        UNION ALL
        SELECT monitor_id, timezone('America/New_York', timezone('UTC', bucket_ts)), speed_sum / vehicle_count, bucket_ts
        FROM arrival_buckets
    )
    GROUP BY ALL
),
instants AS (
    SELECT shown, timezone('UTC', timezone('America/New_York', shown)) AS instant
    FROM (SELECT shown FROM local_buckets UNION SELECT anchor_ts FROM requests)
    WHERE timezone('America/New_York', timezone('America/New_York', shown)) = shown
),
asked AS (
    SELECT DISTINCT target_id, request_time, instant AS anchor_ts FROM requests JOIN instants ON shown = anchor_ts
),
inputs AS (
    SELECT target_id, request_time, anchor_ts, list(coalesce(avg_speed, -59) ORDER BY feature_index) AS features
    FROM asked JOIN slots s USING (target_id)
    LEFT JOIN (FROM local_buckets JOIN instants USING (shown)) b
           ON b.monitor_id = s.monitor_id AND instant = anchor_ts - to_minutes(lag)
    GROUP BY ALL
)
SELECT target_id, request_time, anchor_ts, features, list_position(scores, list_max(scores)) - 1 AS predicted_class,
       if(predicted_class > 3, 'clear', 'congested') AS verdict
FROM (
    SELECT *, [list_dot_product(weights, features) FOR weights IN coefficients] AS scores
    FROM inputs JOIN current_models USING (target_id)
)
