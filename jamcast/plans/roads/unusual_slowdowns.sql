WITH hours AS (
    SELECT monitor_id, date_trunc('hour', ts) AS hour_ts, count(*) AS n, sum(speed) AS total
    FROM complete_readings GROUP BY ALL
)
SELECT * FROM (
    SELECT h.monitor_id, h.hour_ts, h.n AS vehicle_count, h.total / h.n AS avg_speed,
           sum(o.n)::BIGINT AS usual_count, sum(o.total) / sum(o.n) AS usual_speed
    FROM hours h JOIN hours o
        ON o.monitor_id = h.monitor_id AND hour(o.hour_ts) = hour(h.hour_ts) AND o.hour_ts != h.hour_ts
    GROUP BY ALL
)
WHERE vehicle_count >= 5 AND usual_count >= 5 AND usual_speed >= 40 AND avg_speed < usual_speed / 2
