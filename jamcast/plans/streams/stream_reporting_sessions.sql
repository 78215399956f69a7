WITH pauses AS (
    SELECT monitor_id, received_at,
           received_at - lag(received_at) OVER (PARTITION BY monitor_id ORDER BY received_at) AS pause
    FROM valid_messages
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 2 MINUTE) OVER (PARTITION BY monitor_id ORDER BY received_at) AS number
    FROM pauses
)
SELECT monitor_id, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS n_messages
FROM numbered GROUP BY monitor_id, number
