SELECT monitor_id, date_trunc('minute', received_at) + to_minutes(ahead) AS window_end, count(*) AS vehicle_count,
       avg(speed) AS avg_speed, if(avg(speed) >= 40, 'clear', 'congested') AS verdict
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS ahead FROM valid_messages) GROUP BY ALL HAVING sum(speed) > 0
