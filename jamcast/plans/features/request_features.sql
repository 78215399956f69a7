SELECT target_id, anchor_ts, count(*) AS n_requests, features, n_missing
FROM requests JOIN vectors USING (target_id, anchor_ts) GROUP BY ALL
