SELECT target_id, count(*) FILTER (actual_class IS NULL) AS n_unresolved,
       count(*) FILTER (predicted_class <= 3 AND actual_class <= 3) AS hits,
       count(*) FILTER (predicted_class <= 3 AND actual_class > 3) AS false_alarms,
       count(*) FILTER (predicted_class > 3 AND actual_class <= 3) AS misses,
       count(*) FILTER (predicted_class > 3 AND actual_class > 3) AS correct_clears,
       hits / nullif(hits + false_alarms, 0) AS jam_precision, hits / nullif(hits + misses, 0) AS jam_recall
FROM outcomes GROUP BY target_id
