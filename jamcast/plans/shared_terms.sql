-- The terms that the other statements share. They favour plainness over speed. All times are UTC.
WITH RECURSIVE
readings AS (
    SELECT * REPLACE (timezone('UTC', ts) AS ts) FROM speed_readings
),
complete_readings AS (
    SELECT * FROM readings WHERE monitor_id IS NOT NULL AND speed IS NOT NULL AND ts IS NOT NULL
),
reading_minutes AS (
    SELECT monitor_id, date_trunc('minute', ts) AS bucket_ts, sum(speed)::BIGINT AS speed_sum,
           count(*) AS vehicle_count, bool_and(speed = 0) AS all_zero
    FROM complete_readings GROUP BY ALL
),
messages AS (
    SELECT * REPLACE (timezone('UTC', ts) AS ts, timezone('UTC', received_at) AS received_at) FROM speed_messages
),
-- DuckDB's parser also takes trailing commas, NaN and Infinity, which standard JSON does not.
json_objects AS (
    SELECT DISTINCT payload FROM messages
    WHERE try(json_type(payload)) = 'OBJECT'
      AND NOT regexp_matches(regexp_replace(payload, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
),
json_members AS (
    SELECT payload, m.key, m.type,
           CASE WHEN m.type = 'VARCHAR' THEN m.value ->> '$'
                WHEN regexp_full_match(m.value::VARCHAR, '-?[0-9]+') THEN m.value::VARCHAR END AS text
    FROM json_objects, json_each(try(payload::JSON)) m
    QUALIFY row_number() OVER (PARTITION BY payload, m.key ORDER BY m.id DESC) = 1
),
decoded_messages AS (
    SELECT messages.*, id.text AS monitor_id,
           CASE WHEN regexp_full_match(s.text, '[+-]?[0-9]+') THEN try_cast(s.text AS INTEGER) END AS speed,
           CASE WHEN o.payload IS NULL THEN 'malformed'
                WHEN id.text IS NULL THEN 'no_monitor'
                WHEN coalesce(s.type, 'NULL') = 'NULL' THEN 'no_speed'
                WHEN speed IS NULL THEN 'bad_speed'
                ELSE 'ok' END AS status
    FROM messages
    LEFT JOIN json_objects o ON o.payload = messages.payload
    LEFT JOIN json_members id ON id.payload = messages.payload AND id.key = 'monitor_id'
    LEFT JOIN json_members s ON s.payload = messages.payload AND s.key = 'speed'
),
valid_messages AS (
    SELECT * FROM decoded_messages WHERE status = 'ok'
),
arrival_buckets AS (
    SELECT monitor_id, date_trunc('minute', received_at) + INTERVAL 1 MINUTE AS bucket_ts,
           sum(speed)::BIGINT AS speed_sum, count(*) AS vehicle_count
    FROM valid_messages GROUP BY ALL HAVING sum(speed) > 0
),
arrival_entries AS (
    SELECT strftime(bucket_ts, '%Y%m%d_') || monitor_id AS hash_key, strftime(bucket_ts, '%H%M') AS hash_field,
           speed_sum || '_' || vehicle_count AS hash_value
    FROM arrival_buckets
),
typed_writes AS (
    SELECT write_id, hash_key, hash_field, hash_value, timezone('UTC', w.written_at) AS written_at,
           hash_key[10:] AS monitor_id,
           CASE WHEN regexp_matches(hash_key, '^[0-9]{8}_') AND hash_key[:4] != '0000'
                 AND regexp_full_match(hash_field, '([01][0-9]|2[0-3])[0-5][0-9]')
                THEN try_strptime(hash_key[:8] || hash_field, '%Y%m%d%H%M') END AS bucket_ts,
           try_cast(regexp_extract(hash_value, '^([0-9]{1,12})_[0-9]{1,12}$', 1) AS BIGINT) AS speed_sum,
           try_cast(regexp_extract(hash_value, '^[0-9]{1,12}_([0-9]{1,12})$', 1) AS BIGINT) AS vehicle_count,
           CASE WHEN bucket_ts IS NOT NULL AND speed_sum > 0 AND vehicle_count > 0
                THEN speed_sum / vehicle_count END AS avg_speed
    FROM bucket_writes w
),
standing_buckets AS (
    SELECT * FROM typed_writes QUALIFY write_id = max(write_id) OVER (PARTITION BY hash_key, hash_field)
),
buckets AS (
    SELECT monitor_id, bucket_ts, speed_sum, vehicle_count, avg_speed, write_id,
           least(floor(avg_speed / 10), 6)::INTEGER AS class
    FROM standing_buckets WHERE avg_speed IS NOT NULL
),
latest AS (
    SELECT max(bucket_ts) FROM buckets
),
places AS (
    SELECT target_id, (generate_subscripts(related_ids, 1) - 1)::INTEGER AS pos,
           unnest(related_ids) AS monitor_id, len(related_ids) AS list_length
    FROM monitor_relations
),
listed AS (
    SELECT target_id, monitor_id, min(pos) AS pos FROM places WHERE monitor_id IS NOT NULL GROUP BY ALL
),
neighbours AS (
    SELECT target_id AS one, monitor_id AS other FROM listed WHERE target_id != monitor_id
    UNION SELECT monitor_id, target_id FROM listed WHERE target_id != monitor_id
),
slots AS (
    SELECT target_id, monitor_id, lag, ((3 - lag) * list_length + pos)::INTEGER AS feature_index
    FROM (SELECT *, unnest([3, 2, 1]) AS lag FROM places)
),
requests AS (
    SELECT DISTINCT request_id, target_id, request_time, timezone('UTC', r.submitted_at) AS submitted_at,
           CASE WHEN strftime(try_strptime(request_time, '%Y-%m-%d %H:%M'), '%Y-%m-%d %H:%M') = request_time
                 AND request_time[:4] != '0000'
                THEN try_strptime(request_time, '%Y-%m-%d %H:%M') END AS anchor_ts
    FROM forecast_requests r
),
anchors AS (
    SELECT monitor_id AS target_id, bucket_ts AS anchor_ts FROM buckets
    UNION SELECT target_id, anchor_ts FROM requests
    UNION SELECT target_id, (FROM latest) + INTERVAL 1 MINUTE FROM monitor_relations
),
feature_values AS (
    SELECT s.*, anchor_ts, b.avg_speed
    FROM anchors JOIN slots s USING (target_id)
    LEFT JOIN buckets b ON b.monitor_id = s.monitor_id AND b.bucket_ts = anchor_ts - to_minutes(lag)
),
vectors AS (
    SELECT target_id, anchor_ts, list(coalesce(avg_speed, -59) ORDER BY feature_index) AS features,
           count_if(avg_speed IS NULL)::INTEGER AS n_missing
    FROM feature_values GROUP BY ALL
),
examples AS (
    SELECT target_id, anchor_ts, class AS label, features, avg_speed AS speed,
           anchor_ts >= (FROM latest) - INTERVAL 57 MINUTE AS in_lookback,
           anchor_ts > (FROM latest) - INTERVAL 60 MINUTE AS in_last_hour,
           ('0x' || md5('11|' || target_id || '|' || epoch(anchor_ts)::BIGINT)[:8])::BIGINT % 100 < 60 AS trains
    FROM vectors JOIN buckets ON monitor_id = target_id AND bucket_ts = anchor_ts
),
weight_sets AS (
    SELECT coefficients FROM saved_models UNION SELECT coefficients FROM candidate_models
),
-- The number of features that each sound set of coefficients is for.
sound_weights AS (
    SELECT coefficients, len(coefficients[1]) AS n_features FROM weight_sets
    WHERE len(coefficients) = 7 AND len(coefficients[1]) > 0
      AND [len(weights) FOR weights IN coefficients] = [len(coefficients[1]) FOR weights IN coefficients]
      AND len([w FOR w IN flatten(coefficients) IF isfinite(w)]) = 7 * len(coefficients[1])
),
saved AS (
    SELECT m.* REPLACE (timezone('UTC', trained_at) AS trained_at), n_features
    FROM saved_models m LEFT JOIN sound_weights USING (coefficients)
),
fitting_models AS (
    SELECT saved.* FROM saved JOIN monitor_relations USING (target_id) WHERE n_features = 3 * len(related_ids)
),
current_models AS (
    SELECT r.target_id, model_path, trained_at, coefficients
    FROM model_registry r JOIN monitor_relations USING (target_id) JOIN saved USING (model_path)
    WHERE n_features = 3 * len(related_ids)
),
forecasts AS (
    SELECT *, [list_dot_product(weights, features) FOR weights IN coefficients] AS scores,
           list_position(scores, list_max(scores)) - 1 AS predicted_class,
           if(predicted_class > 3, 'clear', 'congested') AS verdict
    FROM vectors JOIN current_models USING (target_id)
),
standing_predictions AS (
    SELECT * FROM prediction_writes QUALIFY write_id = max(write_id) OVER (PARTITION BY hash_key, hash_field)
),
predictions AS (
    SELECT hash_field AS target_id, try_strptime(hash_key, '%Y-%m-%d %H:%M') AS anchor_ts,
           try_cast(hash_value[1] AS INTEGER) AS predicted_class
    FROM standing_predictions
    WHERE strftime(anchor_ts, '%Y-%m-%d %H:%M') = hash_key AND hash_key[:4] != '0000'
      AND regexp_full_match(hash_value, '[0-6]\.0')
),
outcomes AS (
    SELECT predictions.*, avg_speed AS actual_speed, class AS actual_class
    FROM predictions LEFT JOIN buckets ON monitor_id = target_id AND bucket_ts = anchor_ts
),
successive_buckets AS (
    SELECT b.*, p.avg_speed AS previous_speed, p.class AS previous_class
    FROM buckets b LEFT JOIN buckets p ON p.monitor_id = b.monitor_id AND p.bucket_ts = b.bucket_ts - INTERVAL 1 MINUTE
)
