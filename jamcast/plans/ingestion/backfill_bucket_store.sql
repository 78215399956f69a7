SELECT hash_key, hash_field, coalesce(n.hash_value, o.hash_value) AS hash_value, o.hash_value AS previous_value,
       CASE WHEN n.hash_value IS NULL THEN 'kept' WHEN o.hash_value IS NULL THEN 'inserted'
            ELSE 'replaced' END AS action
FROM standing_buckets o FULL JOIN arrival_entries n USING (hash_key, hash_field)
