"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame, an output location, a checkpoint directory and a
:class:`~jamcast.streaming.runner.BatchTrigger`, and returns the running query. A job restarted with the
same checkpoint resumes where it stopped.

Jobs persist their state in tables and read back only the rows affected by a batch, so they accept
arbitrarily late data and hold no history in memory. These tables are tied to their checkpoint. Only the
closed-buckets job, which deliberately cuts off late data, uses a watermark and Spark's state store.
"""
