WITH measured AS (
    SELECT target_id, count(*) AS n, avg((predicted_class = label)::INTEGER) AS accuracy,
           count(*) FILTER (previous_class = label) / count(*) AS baseline_accuracy
    FROM examples JOIN forecasts USING (target_id, anchor_ts)
    JOIN successive_buckets ON monitor_id = target_id AND bucket_ts = anchor_ts
    WHERE in_lookback GROUP BY ALL
)
SELECT target_id, model_path, coalesce(n, 0) AS n_examples, accuracy, baseline_accuracy,
       coalesce(accuracy > 0.6, false) AS passes
FROM current_models LEFT JOIN measured USING (target_id)
