WITH RECURSIVE steps (target_id, step, features, predicted_class) AS (
    SELECT target_id, 1, features, predicted_class
    FROM forecasts WHERE anchor_ts = (FROM latest) + INTERVAL 1 MINUTE
    UNION ALL
    SELECT target_id, step + 1, moved_on, list_position(scores, list_max(scores)) - 1
    FROM (
        SELECT *, [list_dot_product(weights, moved_on) FOR weights IN coefficients] AS scores
        FROM (
            SELECT own.target_id, own.step,
                   own.features[list_length + 1:] || list(
                       coalesce(10 * other.predicted_class + 5, own.features[2 * list_length + pos + 1]) ORDER BY pos
                   ) AS moved_on
            FROM steps own JOIN places USING (target_id) LEFT JOIN steps other ON other.target_id = monitor_id
            GROUP BY own.target_id, own.step, own.features, list_length
        )
        JOIN current_models USING (target_id)
    )
    WHERE step < 10
)
SELECT target_id, step, (FROM latest) + to_minutes(step) AS anchor_ts, predicted_class,
       if(predicted_class > 3, 'clear', 'congested') AS verdict
FROM steps
