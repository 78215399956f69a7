"""Splitting, reporting and refreshing training examples."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jamcast.functions.clock import timestamp_literal
from jamcast.functions.speeds import speed_class
from jamcast.operators.features import MINUTE_WINDOW, FeatureWindow
from jamcast.operators.relations import (
    join_related_monitors,
    explode_relations_with_self,
    filter_nonempty_relations,
)

EXAMPLE_COLUMNS = ("target_id", "anchor_ts", "label", "features")

TRAIN = "train"
TEST = "test"

# The holdout split assigns 60% of examples to the training set, using seed 11.
TRAIN_PERCENT = 60
SPLIT_SEED = 11


def assign_split(seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> Column:
    """Assign each example to ``train`` or ``test`` by hashing its target and anchor.

    Unlike a random split, this is independent of row order and partitioning, so a task retry
    or a longer history never changes an example's assignment.
    """
    split_key = F.concat_ws(
        "|", F.lit(str(seed)), "target_id", F.unix_seconds("anchor_ts")
    )
    hash_percentile = F.conv(F.md5(split_key).substr(1, 8), 16, 10).cast("long") % 100
    return F.when(hash_percentile < train_percent, TRAIN).otherwise(TEST)


def in_last_hour(latest: datetime) -> Column:
    """Return whether an example is in the time-based holdout: the 60 minutes ending at ``latest``."""
    return F.col("anchor_ts") > timestamp_literal(latest - timedelta(hours=1))


def build_holdout_split(buckets: DataFrame, relations: DataFrame) -> DataFrame:
    """Assign each example a split (``side``) and flag targets with both train and test examples as ``trainable``."""
    labels = buckets.select(
        F.col("monitor_id").alias("target_id"),
        F.col("bucket_ts").alias("anchor_ts"),
        speed_class("avg_speed").alias("label"),
    ).where("label IS NOT NULL")
    assignments = labels.join(
        filter_nonempty_relations(relations), "target_id", "left_semi"
    ).withColumn("side", assign_split())
    is_train = F.col("side") == TRAIN
    trainable_flags = assignments.groupBy("target_id").agg(
        (F.bool_or(is_train) & F.bool_or(~is_train)).alias("trainable")
    )
    return assignments.join(trainable_flags, "target_id")


def build_report_lines(examples: DataFrame, accuracies: DataFrame) -> DataFrame:
    """Build the training report: each target's examples from one lookback window in time order, then its accuracy.

    ``accuracies`` must have at most one row per ``target_id``. Targets without examples are omitted.
    """
    example_lines = examples.selectExpr(
        "target_id",
        "'example' AS kind",
        "anchor_ts",
        "concat('(', double(label), ',[', array_join(CAST(features AS ARRAY<STRING>), ','), '])') AS line",
    )
    accuracy_lines = accuracies.selectExpr(
        "target_id", "'accuracy' AS kind", "nvl(string(accuracy), 'NaN') AS line"
    )
    line_window = Window.partitionBy("target_id").orderBy(F.asc_nulls_last("anchor_ts"))
    return (
        example_lines.unionByName(accuracy_lines, allowMissingColumns=True)
        .select(
            "target_id",
            F.row_number().over(line_window).alias("line_no"),
            "kind",
            "anchor_ts",
            "line",
        )
        .where("kind = 'example' OR line_no > 1")
    )


def find_affected_blocks(
    changed_buckets: DataFrame,
    relations: DataFrame,
    feature_window: FeatureWindow = MINUTE_WINDOW,
) -> DataFrame:
    """Return the distinct ``target_id`` and ``block`` pairs whose examples depend on ``changed_buckets``."""
    blocks = changed_buckets.select(
        "monitor_id",
        F.explode(feature_window.blocks_fed_by("bucket_ts")).alias("block"),
    ).distinct()
    return (
        join_related_monitors(explode_relations_with_self(relations), blocks)
        .select("target_id", "block")
        .distinct()
    )
