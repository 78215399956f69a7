SELECT grain, if(grain LIKE 'monitor%', m.monitor_id, NULL) AS monitor_id,
       date_trunc(split_part(grain, '_', 2), bucket_ts) AS period_start,
       count(*) AS n_buckets, count(*) FILTER (speed_sum / m.vehicle_count < 40) AS n_congested,
       sum(m.vehicle_count)::BIGINT AS vehicle_count, sum(speed_sum) / sum(m.vehicle_count) AS avg_speed
FROM (
    SELECT *, unnest(['monitor_hour', 'monitor_day', 'network_hour', 'network_day']) AS grain
    FROM reading_minutes WHERE speed_sum > 0
) m
GROUP BY ALL
