WITH duels AS (
    SELECT run_id, target_id, label, predicted_class,
           [try(list_dot_product(weights, e.features)) FOR weights IN c.coefficients] AS rival_scores,
           list_position(rival_scores, list_max(rival_scores)) - 1 AS rival_class
    FROM candidate_models c JOIN sound_weights USING (coefficients)
    JOIN examples e USING (target_id) JOIN forecasts USING (target_id, anchor_ts)
    WHERE in_lookback AND n_features = len(e.features)
)
SELECT run_id, target_id, count(*) AS n_examples, count(*) FILTER (rival_class = label) AS candidate_right,
       count(*) FILTER (predicted_class = label) AS current_right,
       count(*) FILTER (rival_class != predicted_class) AS n_disagree,
       if(candidate_right > current_right, 'candidate', 'current') AS winner
FROM duels GROUP BY run_id, target_id
