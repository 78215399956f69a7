SELECT target_id, anchor_ts, label, features FROM examples
