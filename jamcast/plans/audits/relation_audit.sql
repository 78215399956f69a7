SELECT target_id, len(related_ids)::INTEGER AS list_length, list_contains(related_ids, target_id) AS lists_itself,
       (list_count(related_ids) - list_unique(related_ids))::INTEGER AS n_repeated,
       (SELECT count(*) FROM places p ANTI JOIN buckets USING (monitor_id) WHERE p.target_id = r.target_id)::INTEGER
           AS n_silent,
       (SELECT count(*) FROM listed l WHERE monitor_id = r.target_id AND l.target_id != r.target_id) AS n_listed_by,
       (SELECT count(*) FROM buckets WHERE monitor_id = r.target_id) AS n_own_buckets
FROM monitor_relations r
