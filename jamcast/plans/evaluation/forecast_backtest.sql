WITH scored AS (
    SELECT target_id, model_path, (epoch_us(anchor_ts) - epoch_us(trained_at)) // 3600000000 AS age_hours,
           [list_dot_product(weights, features) FOR weights IN coefficients] AS scores,
           abs(list_position(scores, list_max(scores)) - 1 - label) AS miss
    FROM examples JOIN fitting_models USING (target_id) WHERE trained_at <= anchor_ts
    QUALIFY row_number() OVER (PARTITION BY target_id, anchor_ts ORDER BY trained_at DESC, model_path DESC) = 1
)
SELECT target_id, model_path, age_hours, count(*) AS n_examples, count(*) FILTER (miss = 0) AS n_correct,
       avg((miss = 0)::INTEGER) AS accuracy, avg(miss) AS mean_class_error
FROM scored GROUP BY ALL
