"""Explicit schemas for the input tables. Schema inference is never used."""

# Typed historical readings: one row per passing vehicle, timestamped by the monitor.
READINGS = "reading_id BIGINT, monitor_id STRING, speed INT, ts TIMESTAMP"

# Raw topic messages. `ts` is the producer's event time and `received_at` is the broker arrival time.
MESSAGES = (
    "message_id BIGINT, topic_partition INT, topic_offset BIGINT, message_key STRING, "
    "payload STRING, ts TIMESTAMP, received_at TIMESTAMP"
)

# Key-value store entries and their write log. A higher `write_id` indicates a later write.
ENTRIES = "hash_key STRING, hash_field STRING, hash_value STRING"
WRITES = f"write_id BIGINT, {ENTRIES}, written_at TIMESTAMP"

# One row per target, listing the monitors used for its forecast in feature order.
RELATIONS = "target_id STRING, related_ids ARRAY<STRING>"

# `feature_layout` describes the features a model was trained on; it is null for models saved without one.
MODELS = (
    "model_path STRING, target_id STRING, trained_at TIMESTAMP, "
    "coefficients ARRAY<ARRAY<DOUBLE>>, feature_layout STRING"
)
CANDIDATES = (
    "run_id BIGINT, target_id STRING, trained_at TIMESTAMP, accuracy DOUBLE, "
    "coefficients ARRAY<ARRAY<DOUBLE>>, feature_layout STRING"
)
REGISTRY = "target_id STRING, model_path STRING"

# `request_time` is the requested minute as unparsed user input.
REQUESTS = (
    "request_id BIGINT, target_id STRING, request_time STRING, submitted_at TIMESTAMP"
)

# Typed bucket table, partitioned by `bucket_date`.
BUCKETS = (
    "monitor_id STRING, bucket_ts TIMESTAMP, speed_sum BIGINT, vehicle_count BIGINT, "
    "avg_speed DOUBLE, speed_class INT, bucket_date DATE"
)

# One row per hash in the bucket store, with its fields serialized as a JSON object.
HASHES = "hash_key STRING, n_fields INT, entries STRING"
