WITH gated AS (
    SELECT *, coalesce(accuracy > 0.6 AND NOT isnan(accuracy) AND coefficients IS NOT NULL, false) AS accepted
    FROM candidate_models
),
winners AS (
    SELECT *, 'models/' || target_id || strftime(timezone('UTC', trained_at), '_%Y%m%d%H%M%S') AS path
    FROM gated WHERE accepted
    QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY trained_at DESC, run_id DESC) = 1
),
tallies AS (
    SELECT target_id, count(*) FILTER (accepted) AS passed, count(*) FILTER (NOT accepted) AS failed
    FROM gated GROUP BY ALL
)
SELECT target_id, r.model_path AS previous_path, coalesce(path, r.model_path) AS model_path, run_id, accuracy,
       coalesce(passed, 0) AS n_accepted, coalesce(failed, 0) AS n_rejected
FROM tallies LEFT JOIN winners USING (target_id) FULL JOIN model_registry r USING (target_id)
