WITH counted AS (
    SELECT target_id, trained_at, class,
           count(*) FILTER (bucket_ts > trained_at - INTERVAL 1 HOUR AND bucket_ts <= trained_at) AS earlier,
           count(*) FILTER (bucket_ts > (FROM latest) - INTERVAL 1 HOUR) AS recent
    FROM current_models LEFT JOIN buckets ON monitor_id = target_id GROUP BY ALL
),
compared AS (
    SELECT *, abs(earlier / nullif(sum(earlier) OVER target, 0) - recent / nullif(sum(recent) OVER target, 0)) AS gap
    FROM counted WINDOW target AS (PARTITION BY target_id)
)
SELECT target_id, trained_at, sum(earlier)::BIGINT AS n_then, sum(recent)::BIGINT AS n_now, sum(gap) / 2 AS drift
FROM compared GROUP BY ALL
