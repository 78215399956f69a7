WITH delivered AS (
    SELECT *, date_trunc('minute', ts) AS bucket_ts,
           CASE WHEN received_at < TIMESTAMP '2025-03-11 00:15:00' THEN 1
                WHEN received_at < TIMESTAMP '2025-03-11 00:40:00' THEN 2 ELSE 3 END AS delivery
    FROM valid_messages WHERE ts IS NOT NULL
),
watermarks AS (
    SELECT delivery,
           (SELECT max(ts) FROM delivered earlier WHERE earlier.delivery < d.delivery) - INTERVAL 1 MINUTE AS watermark
    FROM (SELECT DISTINCT delivery FROM delivered) d
)
SELECT monitor_id, bucket_ts, sum(speed)::BIGINT AS speed_sum, count(*) AS vehicle_count
FROM delivered JOIN watermarks USING (delivery)
WHERE (watermark IS NULL OR bucket_ts + INTERVAL 1 MINUTE > watermark)
  AND bucket_ts + INTERVAL 1 MINUTE <= (SELECT max(ts) FROM delivered) - INTERVAL 1 MINUTE
GROUP BY ALL HAVING sum(speed) > 0
