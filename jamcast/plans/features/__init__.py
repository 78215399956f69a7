"""Queries that build training examples and feature vectors."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from jamcast.functions.clock import HOUR
from jamcast.functions.spans import Span
from jamcast.jobs.examples import build_examples, examples_table, refresh_examples
from jamcast.operators import examples, requests
from jamcast.operators.buckets import build_speed_buckets
from jamcast.operators.features import FeatureWindow, build_labelled_examples
from jamcast.operators.relations import get_related_series
from jamcast.plans.inputs import Inputs
from jamcast.sources.files import replace_output


def related_monitor_series(
    spark: SparkSession, data_dir: str, day: date = date(2025, 3, 10)
) -> DataFrame:
    """Return one UTC day of per-minute speeds for each position in each target's list of related monitors."""
    inputs = Inputs(spark, data_dir)
    day_span = Span.between(
        datetime.combine(day, time.min), datetime.combine(day, time.max)
    )
    return get_related_series(inputs.buckets_within(day_span), inputs.relations)


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all training examples: three minutes of related monitor speeds, labelled with the target's next class."""
    inputs = Inputs(spark, data_dir)
    return replace_output(
        inputs.examples.select(*examples.EXAMPLE_COLUMNS), inputs.workspace
    )


def hourly_training_examples(
    spark: SparkSession, data_dir: str, width: int = HOUR, lags: int = 3
) -> DataFrame:
    """Build examples directly from the archive with buckets of ``width`` seconds, for a longer forecast horizon."""
    inputs = Inputs(spark, data_dir)
    labelled_examples = build_labelled_examples(
        build_speed_buckets(inputs.readings, width=width),
        inputs.relations,
        FeatureWindow(width, lags),
    )
    return labelled_examples.select(*examples.EXAMPLE_COLUMNS)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each example to the training or holdout set using a deterministic 60/40 split."""
    inputs = Inputs(spark, data_dir)
    return examples.build_holdout_split(inputs.buckets, inputs.relations)


def refresh_training_examples(
    spark: SparkSession,
    data_dir: str,
    built_at: datetime = datetime(2025, 3, 10, 23, 30, tzinfo=UTC),
) -> DataFrame:
    """Build an examples table from the writes before ``built_at``, refresh it incrementally and return the changes."""
    inputs = Inputs(spark, data_dir)
    table = examples_table(spark, inputs.workspace)
    build_examples(table, inputs.writes, inputs.relations, before=built_at)
    return refresh_examples(table, inputs.writes, inputs.relations, since=built_at)


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature vector for each requested target and minute."""
    inputs = Inputs(spark, data_dir)
    unique_requests = requests.deduplicate_requests(inputs.read("forecast_requests"))
    return requests.build_request_features(
        unique_requests, inputs.stores.buckets_before(unique_requests), inputs.relations
    )


def request_features_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each request's point-in-time features as of submission, and count how many changed later."""
    inputs = Inputs(spark, data_dir)
    unique_requests = requests.deduplicate_requests(inputs.read("forecast_requests"))
    return requests.build_point_in_time_features(
        unique_requests, inputs.writes, inputs.relations
    )
