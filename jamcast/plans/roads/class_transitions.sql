SELECT monitor_id, previous_class AS from_class, class AS to_class, count(*) AS n_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY monitor_id, previous_class) AS probability
FROM successive_buckets WHERE previous_class IS NOT NULL GROUP BY monitor_id, previous_class, class
