SELECT message_id, ts, status,
       if(status = 'ok', monitor_id, NULL) AS monitor_id, if(status = 'ok', speed, NULL) AS speed
FROM decoded_messages
