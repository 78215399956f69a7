SELECT actual_class, predicted_class, count(target_id) AS n_forecasts,
       count(target_id) / nullif(sum(count(target_id)) OVER (PARTITION BY actual_class), 0) AS share_of_actual,
       count(target_id) / nullif(sum(count(target_id)) OVER (PARTITION BY predicted_class), 0) AS share_of_predicted
FROM (SELECT (range // 7)::INTEGER AS actual_class, (range % 7)::INTEGER AS predicted_class FROM range(49))
LEFT JOIN outcomes USING (actual_class, predicted_class)
GROUP BY actual_class, predicted_class
