"""Text corpus preparation for language-model training.

Each module implements one operator as DataFrame transformations. All follow three conventions:

* Null text is treated as an empty string, text is never truncated, and empty input gives empty output.
* ``with_...`` functions preserve the input rows and columns and add new columns, replacing any of the
  same name. ``keep_...`` and ``drop_...`` functions filter rows without modifying them. All other
  functions read only the columns they name and ignore extra columns.
* Intermediate results are checkpointed to ``spark.checkpoint.dir``, so they survive executor loss.
"""
