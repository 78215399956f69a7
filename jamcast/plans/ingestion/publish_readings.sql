SELECT reading_id, NULL::VARCHAR AS message_key,
       json_object(
           'monitor_id', if(regexp_full_match(monitor_id, '[0-9]{1,3}'), lpad(monitor_id, 4, '0'), monitor_id),
           'speed', if(speed < 0, '-', '') || printf('%03d', abs(speed::BIGINT))
       )::VARCHAR AS payload,
       ts
FROM readings WHERE monitor_id IS NOT NULL AND speed IS NOT NULL
