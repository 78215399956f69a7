SELECT target_id, anchor_ts, label, if(trains, 'train', 'test') AS side,
       count(DISTINCT trains) OVER (PARTITION BY target_id) = 2 AS trainable
FROM examples
