SELECT topic_partition, lag(topic_offset) OVER rising + 1 AS first_missing, topic_offset - 1 AS last_missing,
       topic_offset - lag(topic_offset) OVER rising - 1 AS n_missing,
       lag(arrival) OVER rising AS before_at, arrival AS after_at
FROM (SELECT topic_partition, topic_offset, min(received_at) AS arrival FROM messages GROUP BY ALL)
WINDOW rising AS (PARTITION BY topic_partition ORDER BY topic_offset)
QUALIFY n_missing > 0
