"""Publish models by saving them first and then updating the registry.

If a job fails between the two steps, the previous registry entries stay active and a rerun
completes the publication. The registry never references a model that cannot be loaded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamcast.operators.models import (
    MIN_ACCURACY,
    get_accepted_versions,
    is_accepted,
    get_latest_per_target,
)
from jamcast.sources.stores import Locations, Stores


def save_and_register(
    stores: Stores, versions: DataFrame, latest_versions: DataFrame
) -> int:
    """Save ``versions`` (one per path), then register ``latest_versions`` (one per target). Returns the registry write ID."""
    stores.models.upsert(versions)
    return stores.registry.upsert(latest_versions)


def publish_candidates(
    candidates: DataFrame, locations: Locations, min_accuracy: float = MIN_ACCURACY
) -> DataFrame:
    """Validate candidate models, save the accepted ones and register the latest for each target.

    Returns one row per target with a candidate or a registry entry: its previous and current model paths,
    the selected run, and the counts of accepted and rejected candidates.
    """
    stores = Stores(candidates.sparkSession, locations)
    versions = get_accepted_versions(candidates, min_accuracy)
    latest_versions = get_latest_per_target(versions)
    write_id = save_and_register(stores, versions, latest_versions)

    accepted = is_accepted(min_accuracy)
    candidate_counts = candidates.groupBy("target_id").agg(
        F.count_if(accepted).alias("n_accepted"),
        F.count_if(~accepted).alias("n_rejected"),
    )
    return (
        stores.registry.read(before=write_id)
        .withColumnRenamed("model_path", "previous_path")
        .join(stores.registry.read(), "target_id", "right")
        .join(
            latest_versions.select("target_id", "run_id", "accuracy"),
            "target_id",
            "left",
        )
        .join(candidate_counts, "target_id", "full")
        .fillna(0, ["n_accepted", "n_rejected"])
    )
