"""Model training: per-target models fitted inside Spark tasks, or one network-wide model with Spark ML."""
