SELECT monitor_id, hour(ts)::INTEGER AS hour_of_day, count(DISTINCT ts::DATE) AS n_days, count(*) AS vehicle_count,
       avg((speed < 40)::INTEGER) AS slow_share,
       list(speed ORDER BY speed)[(count(*) * 50 + 99) // 100] AS median_speed,
       list(speed ORDER BY speed)[(count(*) * 85 + 99) // 100] AS p85_speed
FROM complete_readings GROUP BY ALL
