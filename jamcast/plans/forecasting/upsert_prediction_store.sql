WITH written AS (
    SELECT DISTINCT request_time AS hash_key, target_id AS hash_field, predicted_class || '.0' AS hash_value
    FROM requests JOIN forecasts USING (target_id, anchor_ts)
)
SELECT hash_key, hash_field, coalesce(n.hash_value, o.hash_value) AS hash_value, o.hash_value AS previous_value,
       CASE WHEN n.hash_value IS NULL THEN 'kept' WHEN o.hash_value IS NULL THEN 'inserted'
            ELSE 'replaced' END AS action
FROM standing_predictions o FULL JOIN written n USING (hash_key, hash_field)
