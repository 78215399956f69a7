"""Compare training and prediction results across experiment configurations."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcast.jobs.prediction import predict
from jamcast.jobs.training import train
from jamcast.parallel import run_concurrently
from jamcast.sources.stores import Locations, Stores


class ExperimentConfig(NamedTuple):
    """Feature window length in minutes, training set percentage and train/test split seed for one experiment."""

    n_lags: int
    train_pct: int
    seed: int


def compare_settings(
    spark: SparkSession,
    locations: Locations,
    configs: Sequence[ExperimentConfig],
    output_path: str,
) -> DataFrame:
    """Train and forecast the next minute for each distinct config. Returns one row per target and config.

    Buckets and relations are read from ``locations``. Each config writes its models, registry, report and
    predictions to its own directory under ``output_path``, so the live stores are not modified.
    """
    latest = Stores(spark, locations).buckets.latest_minute()

    def run_experiment(config: ExperimentConfig) -> DataFrame:
        run_locations = Locations.under(f"{output_path}/{'-'.join(map(str, config))}")
        run_locations = replace(
            run_locations, relations=locations.relations, buckets=locations.buckets
        )
        evaluations = train(
            spark,
            run_locations,
            latest,
            lags=config.n_lags,
            train_percent=config.train_pct,
            seed=config.seed,
        )
        forecasts = predict(spark, run_locations, lags=config.n_lags).select(
            "target_id", "predicted_class"
        )
        config_cols = (
            F.lit(value).alias(name) for name, value in config._asdict().items()
        )
        summary = evaluations.select(
            "target_id",
            *config_cols,
            "n_train",
            "n_test",
            "coefficients",
            "accuracy",
            "status",
        )
        return summary.join(forecasts, "target_id", "left")

    results = run_concurrently(
        spark,
        *(
            partial(run_experiment, ExperimentConfig(*config))
            for config in dict.fromkeys(configs)
        ),
    )
    return reduce(DataFrame.unionByName, results)
