SELECT target_id, s.monitor_id, lag AS lag_minutes, count(b.avg_speed) AS n_pairs,
       CASE WHEN count(DISTINCT b.avg_speed) > 1 AND count(DISTINCT own.avg_speed) FILTER (b.avg_speed > 0) > 1
            THEN corr(own.avg_speed, b.avg_speed) END AS correlation
FROM (SELECT DISTINCT target_id, monitor_id, lag FROM slots WHERE monitor_id IS NOT NULL) s
LEFT JOIN buckets own ON own.monitor_id = target_id
LEFT JOIN buckets b ON b.monitor_id = s.monitor_id AND b.bucket_ts = own.bucket_ts - to_minutes(lag)
GROUP BY target_id, s.monitor_id, lag
