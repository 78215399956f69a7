SELECT target_id, feature_index, lag AS lag_minutes, monitor_id, count(*) AS n_examples,
       count(*) - count(avg_speed) AS n_missing, avg(avg_speed) AS mean_speed, stddev_pop(avg_speed) AS stddev_speed
FROM feature_values SEMI JOIN examples USING (target_id, anchor_ts) GROUP BY ALL
