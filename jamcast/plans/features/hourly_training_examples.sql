WITH hours AS (
    SELECT monitor_id, date_trunc('hour', ts) AS hour_ts, sum(speed) / count(*) AS speed
    FROM complete_readings GROUP BY ALL HAVING sum(speed) > 0
)
SELECT target_id, own.hour_ts AS anchor_ts, least(floor(own.speed / 10), 6)::INTEGER AS label,
       list(coalesce(h.speed, -59) ORDER BY feature_index) AS features
FROM slots s JOIN hours own ON own.monitor_id = s.target_id
LEFT JOIN hours h ON h.monitor_id = s.monitor_id AND h.hour_ts = own.hour_ts - to_hours(lag)
GROUP BY ALL
