"""Training jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcast.functions.clock import EPOCH, timestamp_literal
from jamcast.functions.zones import UTC_ZONE
from jamcast.jobs.publishing import save_and_register
from jamcast.learning import pooled
from jamcast.learning.hourly import PUBLISHED, evaluate_targets
from jamcast.operators.buckets import get_current_buckets
from jamcast.operators.examples import (
    EXAMPLE_COLUMNS,
    SPLIT_SEED,
    TRAIN_PERCENT,
    assign_split,
    build_report_lines,
)
from jamcast.operators.features import (
    LOOKBACK,
    MINUTE_WINDOW,
    FeatureWindow,
    build_labelled_examples,
    filter_to_lookback,
)
from jamcast.operators.models import MIN_ACCURACY, versioned_path
from jamcast.parallel import run_concurrently
from jamcast.sources.files import replace_output
from jamcast.sources.stores import Locations, Stores

# Each target's lookback window is fitted in a single task. Use `jamcast.learning.tuning` for longer histories.
MAX_LOOKBACK = 7 * 24 * 60


def write_report(lines: DataFrame, output_path: str) -> None:
    """Overwrite the text report, using CRLF line endings and keeping each target's lines together and in order."""
    sorted_lines = lines.repartition("target_id").sortWithinPartitions(
        "target_id", "line_no"
    )
    replace_output(
        sorted_lines.select("line"), output_path, file_format="text", lineSep="\r\n"
    )


def train(
    spark: SparkSession,
    locations: Locations,
    as_of: datetime | None = None,
    lookback: int = LOOKBACK,
    min_accuracy: float = MIN_ACCURACY,
    *,
    lags: int = MINUTE_WINDOW.lags,
    train_percent: int = TRAIN_PERCENT,
    seed: int = SPLIT_SEED,
    zone: str = UTC_ZONE,
) -> DataFrame:
    """Fit a model per target on the ``lookback`` minutes up to ``as_of`` and publish those passing ``min_accuracy``.

    ``as_of`` defaults to the latest minute in the bucket store and is used to version the new models. A
    rejected or skipped target keeps its previous model. The report directory receives the ``examples``,
    the ``evaluations`` of all targets, and a ``text`` report of both.

    Features cover the ``lags`` minutes before an anchor. A hash seeded with ``seed`` assigns ``train_percent``
    percent of the examples to training and the rest to testing. Bucket store keys use local time in ``zone``.

    Returns each target's evaluation with its registered ``model_path`` after the run.
    """
    if not lags <= lookback <= MAX_LOOKBACK:
        raise ValueError(
            f"the lookback must be {lags} to {MAX_LOOKBACK} minutes, not {lookback}"
        )
    if not 0 <= train_percent <= 100:
        raise ValueError(
            f"the share that trains must be 0 to 100 percent, not {train_percent}"
        )
    stores = Stores(spark, locations, zone)
    feature_window = FeatureWindow(lags=lags)
    as_of = as_of or stores.buckets.latest_minute() or EPOCH
    relations = stores.relations()

    buckets = stores.listed_buckets([feature_window.history(as_of, lookback)])
    recent_examples = filter_to_lookback(
        build_labelled_examples(buckets, relations, feature_window),
        as_of,
        lookback,
        feature_window,
    )
    split_examples = recent_examples.select(
        *EXAMPLE_COLUMNS, assign_split(seed, train_percent).alias("side")
    )
    examples = replace_output(split_examples, f"{locations.report}/examples")
    evaluated = evaluate_targets(examples, relations, min_accuracy).withColumn(
        "trained_at", timestamp_literal(as_of)
    )
    evaluations = replace_output(evaluated, f"{locations.report}/evaluations")

    accepted = evaluations.where(F.col("status") == PUBLISHED).withColumns(
        {"model_path": versioned_path(), "feature_layout": feature_window.layout()}
    )
    run_concurrently(
        spark,
        lambda: write_report(
            build_report_lines(examples, evaluations), f"{locations.report}/text"
        ),
        lambda: save_and_register(stores, accepted, accepted),
    )
    return evaluations.drop("related_ids", "trained_at").join(
        stores.registry.read(), "target_id", "left"
    )


def train_pooled(
    spark: SparkSession,
    locations: Locations,
    as_of: datetime | None = None,
    lookback: int | None = LOOKBACK,
    *,
    zone: str = UTC_ZONE,
) -> None:
    """Fit one model for the whole network on the ``lookback`` minutes up to ``as_of``, and publish it.

    If ``lookback`` is ``None``, train on the full history up to ``as_of``. The pooled model is the fallback
    for targets without their own model. If there are no examples, the previous pooled model is kept.
    """
    stores = Stores(spark, locations, zone)
    as_of = as_of or stores.buckets.latest_minute() or EPOCH
    if lookback is None:
        buckets = get_current_buckets(stores.buckets.writes(), zone).where(
            F.col("bucket_ts") <= timestamp_literal(as_of)
        )
        examples = pooled.build_pooled_examples(buckets, stores.relations())
    else:
        buckets = stores.listed_buckets([MINUTE_WINDOW.history(as_of, lookback)])
        examples = filter_to_lookback(
            pooled.build_pooled_examples(buckets, stores.relations()), as_of, lookback
        )
    pooled.publish_model(examples, locations.pooled_model)
