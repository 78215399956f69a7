WITH RECURSIVE networks (monitor_id, network_id) USING KEY (monitor_id) AS (
    SELECT monitor_id, monitor_id FROM (SELECT monitor_id FROM listed UNION SELECT target_id FROM monitor_relations)
    UNION ALL
    SELECT other, min(changed.network_id)
    FROM networks changed JOIN neighbours ON one = changed.monitor_id
    JOIN recurring.networks known ON known.monitor_id = other
    WHERE changed.network_id < known.network_id GROUP BY other
)
SELECT monitor_id, network_id, count(*) OVER network AS n_monitors, count(target_id) OVER network AS n_targets
FROM networks LEFT JOIN monitor_relations ON target_id = monitor_id
WINDOW network AS (PARTITION BY network_id)
