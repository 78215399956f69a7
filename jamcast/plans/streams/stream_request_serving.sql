WITH assigned AS (
    SELECT request_id, r.target_id, r.anchor_ts, model_path,
           [list_dot_product(weights, features) FOR weights IN coefficients] AS scores
    FROM requests r JOIN monitor_relations USING (target_id) LEFT JOIN vectors USING (target_id, anchor_ts)
    LEFT JOIN fitting_models m ON m.target_id = r.target_id AND trained_at <= submitted_at
    WHERE r.anchor_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY trained_at DESC, model_path DESC) = 1
)
SELECT request_id, target_id, anchor_ts, model_path, list_position(scores, list_max(scores)) - 1 AS predicted_class,
       CASE WHEN predicted_class > 3 THEN 'clear' WHEN predicted_class <= 3 THEN 'congested' END AS verdict
FROM assigned
