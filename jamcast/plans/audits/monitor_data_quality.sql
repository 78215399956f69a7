SELECT monitor_id, count(*) AS n_rows, count(*) - count(DISTINCT reading_id) AS n_repeats,
       count(DISTINCT reading_id) FILTER (speed IS NULL) AS n_no_speed,
       count(DISTINCT reading_id) FILTER (ts IS NULL) AS n_no_time,
       count(DISTINCT reading_id) FILTER (speed = 0) AS n_zero,
       count(DISTINCT reading_id) FILTER (speed < 0) AS n_negative,
       min(speed) AS min_speed, max(speed) AS max_speed
FROM readings GROUP BY ALL
