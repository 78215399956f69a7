SELECT request_id, target_id, anchor_ts,
       CASE WHEN anchor_ts IS NULL THEN 'bad_time' WHEN related_ids IS NULL THEN 'unknown_target'
            WHEN model_path IS NULL THEN 'no_model' ELSE 'scored' END AS status,
       model_path, predicted_class, verdict
FROM requests LEFT JOIN monitor_relations USING (target_id) LEFT JOIN forecasts USING (target_id, anchor_ts)
