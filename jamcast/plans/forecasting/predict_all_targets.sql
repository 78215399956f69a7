SELECT target_id, anchor_ts, coalesce(v.n_missing, 0) AS n_missing, model_path, predicted_class, verdict
FROM (SELECT target_id, (FROM latest) + INTERVAL 1 MINUTE AS anchor_ts FROM monitor_relations)
LEFT JOIN vectors v USING (target_id, anchor_ts)
LEFT JOIN forecasts USING (target_id, anchor_ts)
WHERE anchor_ts IS NOT NULL
