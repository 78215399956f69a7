SELECT *,
       CASE WHEN actual_class IS NULL THEN 'pending' WHEN actual_class = predicted_class THEN 'right'
            ELSE 'wrong' END AS status
FROM outcomes
