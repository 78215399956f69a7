"""Build the training examples table and refresh it incrementally from the bucket store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcast.functions.clock import timestamp_literal
from jamcast.functions.spans import Span, collect_covering_spans
from jamcast.operators.buckets import (
    get_current_buckets,
    parse_writes,
    filter_writes_by_spans,
)
from jamcast.operators.examples import EXAMPLE_COLUMNS, find_affected_blocks
from jamcast.operators.features import (
    BLOCK_SIZE,
    MINUTE_WINDOW,
    extract_examples,
    build_labelled_examples,
    build_speed_panels,
)
from jamcast.operators.latest import diff_by_key
from jamcast.sources.folders import checkpoint_dataframe
from jamcast.sources.keyed import KeyedTable


def examples_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the examples table, keyed by target and anchor timestamp."""
    schema = "target_id STRING, anchor_ts TIMESTAMP, label INT, features ARRAY<DOUBLE>"
    return KeyedTable(
        spark, path, schema, ["target_id", "anchor_ts"], filed_by="anchor_ts"
    )


def build_examples(
    table: KeyedTable, writes: DataFrame, relations: DataFrame, before: datetime
) -> None:
    """Populate a new table with examples built from bucket writes earlier than ``before``."""
    prior_writes = writes.where(F.col("written_at") < timestamp_literal(before))
    table.seed(build_labelled_examples(get_current_buckets(prior_writes), relations))


def refresh_examples(
    table: KeyedTable, writes: DataFrame, relations: DataFrame, since: datetime
) -> DataFrame:
    """Update the examples table from bucket writes at or after ``since``, and return the changes.

    Only the hourly blocks of targets that depend on a changed bucket are rebuilt and diffed. Unaffected
    hours are not read from either the write log or the table.
    """
    changed_buckets = parse_writes(
        writes.where(F.col("written_at") >= timestamp_literal(since))
    )
    affected_blocks = checkpoint_dataframe(
        find_affected_blocks(changed_buckets, relations)
    )
    block_starts = collect_covering_spans(
        affected_blocks,
        F.timestamp_seconds(F.col("block") * BLOCK_SIZE * MINUTE_WINDOW.width),
    )
    spans = [
        Span(start.first - MINUTE_WINDOW.lags, start.last + BLOCK_SIZE - 1)
        for start in block_starts
    ]

    panels = build_speed_panels(
        get_current_buckets(filter_writes_by_spans(writes, spans)),
        relations,
        blocks=affected_blocks,
    )
    rebuilt = extract_examples(panels).select(*EXAMPLE_COLUMNS)
    stored = table.read(spans).withColumn("block", MINUTE_WINDOW.block_of("anchor_ts"))
    stale = stored.join(affected_blocks, ["target_id", "block"], "left_semi")
    changes = checkpoint_dataframe(diff_by_key(stale, rebuilt, table.keys))
    table.apply(changes)
    return changes
