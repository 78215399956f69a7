WITH hourly AS (
    SELECT date_trunc('hour', bucket_ts) AS hour_ts, monitor_id, count(*) AS congested_minutes,
           sum(vehicle_count)::BIGINT AS congested_vehicles, sum(speed_sum) / sum(vehicle_count) AS jam_speed
    FROM buckets WHERE avg_speed < 40 GROUP BY ALL
)
SELECT hour_ts, (row_number() OVER worst_first)::INTEGER AS place, * EXCLUDE (hour_ts)
FROM hourly
WINDOW worst_first AS (PARTITION BY hour_ts ORDER BY congested_vehicles DESC, congested_minutes DESC, monitor_id)
QUALIFY place <= 10
