WITH RECURSIVE walks (target_id, monitor_id, steps) AS (
    SELECT target_id, target_id, 0 FROM monitor_relations
    UNION
    SELECT w.target_id, l.monitor_id, steps + 1 FROM walks w JOIN listed l ON l.target_id = w.monitor_id WHERE steps < 3
)
SELECT target_id, monitor_id, min(steps) AS hops,
       (row_number() OVER (PARTITION BY target_id ORDER BY min(steps), monitor_id) - 1)::INTEGER AS pos
FROM walks GROUP BY target_id, monitor_id
