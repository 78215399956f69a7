WITH silenced AS (
    SELECT target_id, l.monitor_id, anchor_ts,
           list(if(f.monitor_id = l.monitor_id, -59, coalesce(avg_speed, -59)) ORDER BY feature_index) AS remaining
    FROM listed l JOIN feature_values f USING (target_id) GROUP BY ALL
),
trials AS (
    SELECT target_id, monitor_id, label, predicted_class,
           [list_dot_product(weights, remaining) FOR weights IN coefficients] AS scores_without,
           list_position(scores_without, list_max(scores_without)) - 1 AS class_without
    FROM silenced JOIN examples USING (target_id, anchor_ts) JOIN forecasts USING (target_id, anchor_ts)
)
SELECT target_id, monitor_id, count(*) AS n_examples, avg((predicted_class = label)::INTEGER) AS accuracy,
       avg((class_without = label)::INTEGER) AS accuracy_without,
       count(*) FILTER ((predicted_class > 3) != (class_without > 3)) AS verdict_flips
FROM trials GROUP BY ALL
