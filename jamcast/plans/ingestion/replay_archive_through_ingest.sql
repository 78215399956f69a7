WITH padded AS (
    SELECT if(regexp_full_match(monitor_id, '[0-9]{1,3}'), lpad(monitor_id, 4, '0'), monitor_id) AS monitor_id,
           speed, ts, monitor_id IS NOT NULL AND speed IS NOT NULL AND ts IS NOT NULL AS complete
    FROM readings
),
minutes AS (
    SELECT monitor_id, complete, date_trunc('minute', ts) + INTERVAL 1 MINUTE AS stamp, count(*) AS n,
           sum(speed) AS total, complete AND total > 0 AS is_stored
    FROM padded GROUP BY monitor_id, complete, stamp
)
SELECT monitor_id, sum(n)::BIGINT AS n_rows, sum(if(complete, 0, n))::BIGINT AS n_set_aside,
       sum(if(complete AND NOT is_stored, n, 0))::BIGINT AS n_dropped, sum(if(is_stored, n, 0))::BIGINT AS n_stored,
       count(*) FILTER (is_stored) AS n_buckets, sum(if(is_stored, total, 0))::BIGINT AS speed_sum,
       min(stamp) FILTER (is_stored) AS first_stamp, max(stamp) FILTER (is_stored) AS last_stamp
FROM minutes GROUP BY monitor_id
