SELECT bucket_ts, count(*) AS n_monitors, count(*) FILTER (b.avg_speed < 40) AS n_congested,
       count(*) FILTER (b.avg_speed < 40 AND previous_speed >= 40) AS n_new_jams,
       sum(b.vehicle_count)::BIGINT AS vehicle_count,
       sum(if(b.avg_speed < 40, b.vehicle_count, 0)) / sum(b.vehicle_count) AS congested_vehicle_share,
       sum(speed_sum) / sum(b.vehicle_count) AS avg_speed
FROM successive_buckets b GROUP BY ALL
