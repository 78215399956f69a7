SELECT r.target_id, model_path, trained_at,
       CASE WHEN trained_at IS NULL THEN 'dangling' WHEN related_ids IS NULL THEN 'retired'
            WHEN n_features = 3 * len(related_ids) THEN 'current' ELSE 'unfit' END AS status
FROM model_registry r LEFT JOIN monitor_relations USING (target_id) LEFT JOIN saved USING (model_path)
UNION ALL
SELECT target_id, model_path, trained_at,
       if(EXISTS (
           FROM model_registry r JOIN saved newer USING (model_path)
           WHERE r.target_id = s.target_id AND newer.trained_at >= s.trained_at
       ), 'superseded', 'unpublished')
FROM saved s ANTI JOIN model_registry USING (target_id, model_path)
