"""Per-target classifiers trained on the full history, with the L2 penalty tuned on the last hour.

Each target's history is split into chunks small enough for one task. Chunks are fitted independently,
and their weighted mean initialises the target's optimiser. Each pass then aggregates loss statistics
over all chunks of the unconverged models and takes one Newton step, until the gradient over the full
history converges to zero.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jamcast.functions.clock import MINUTE, period_index
from jamcast.functions.columns import fraction_where
from jamcast.learning.newton import (
    MAX_PASSES,
    Search,
    advance_search,
    fit_regularisation_path,
    compute_loss_statistics,
    standardise,
    unscale_weights,
)
from jamcast.operators.examples import EXAMPLE_COLUMNS, in_last_hour
from jamcast.operators.forecasts import classify
from jamcast.operators.skew import never_broadcast
from jamcast.parallel import repartition_for_cpu, pickle_module_by_value
from jamcast.sources.folders import checkpoint_dataframe

pickle_module_by_value(__name__)

PENALTIES = (0.001, 0.01, 0.1)
CHUNK_MINUTES = 50_000

_LOG = logging.getLogger(__name__)
_FIT_KEYS = ["target_id", "penalty"]
_SEARCH_STATE_SCHEMA = (
    "weights ARRAY<DOUBLE>, loss DOUBLE, step ARRAY<DOUBLE>, converged BOOLEAN"
)
_MODEL_SCHEMA = "coefficients ARRAY<ARRAY<DOUBLE>>, intercepts ARRAY<DOUBLE>"


def _apply_row_udf(
    row_func: Callable[[tuple], tuple], schema: str, *columns: str
) -> Column:
    """Apply ``row_func`` to each row's ``columns`` in a pandas UDF, returning a struct with the given ``schema``."""

    def apply_batch(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([tuple(row_func(row)) for row in batch.itertuples()])

    return F.pandas_udf(apply_batch, schema)(F.struct(*columns))


def _standardise_chunk(chunk: tuple) -> np.ndarray:
    return standardise(
        chunk.features.reshape(len(chunk.labels), -1), chunk.mean, chunk.deviation
    )


def _fit_chunk(
    penalties: Sequence[float], chunk: tuple
) -> tuple[list[float], list[np.ndarray]]:
    """Return the penalties and their fitted weights, scaled by the chunk's fraction of the target's examples."""
    weights_by_penalty = dict(
        fit_regularisation_path(_standardise_chunk(chunk), chunk.labels, penalties)
    )
    return list(weights_by_penalty), [
        weights.ravel() * (len(chunk.labels) / chunk.n_train)
        for weights in weights_by_penalty.values()
    ]


def _compute_chunk_statistics(curved: bool, chunk: tuple) -> tuple[np.ndarray]:
    return (
        compute_loss_statistics(
            chunk.weights + chunk.step, _standardise_chunk(chunk), chunk.labels, curved
        ),
    )


def _take_step(row: tuple) -> Search:
    return advance_search(
        Search(row.weights, row.loss, row.step, False),
        row.parts.sum(axis=0),
        row.penalty,
    )


def _chunk_examples(
    examples: DataFrame, chunk_minutes: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-target statistics (``n_train`` and feature moments), and the example chunks joined to them."""
    summary = Summarizer.metrics("mean", "std").summary(array_to_vector("features"))
    target_stats = checkpoint_dataframe(
        examples.groupBy("target_id").agg(
            F.count("*").alias("n_train"),
            F.min("minute").alias("first_minute"),
            vector_to_array(summary["mean"]).alias("mean"),
            vector_to_array(summary["std"]).alias("deviation"),
        )
    )
    grouped_examples = (
        examples.join(
            never_broadcast(target_stats.select("target_id", "first_minute")),
            "target_id",
        )
        .groupBy(
            "target_id", F.expr(f"(minute - first_minute) DIV {chunk_minutes} AS chunk")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("minute", "label", "features"))).alias(
                "rows"
            )
        )
        .selectExpr(
            "target_id",
            "chunk",
            "rows.label AS labels",
            "flatten(rows.features) AS features",
        )
    )
    chunks = grouped_examples.join(never_broadcast(target_stats), "target_id")
    return target_stats, checkpoint_dataframe(
        repartition_for_cpu(chunks, "target_id", "chunk")
    )


def _collect_chunk_results(chunk_results: DataFrame) -> DataFrame:
    """Collect the ``part`` values for each target and penalty into an array ordered by chunk."""
    return chunk_results.groupBy(*_FIT_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("chunk", "part")))["part"].alias("parts")
    )


def fit_penalised(
    examples: DataFrame,
    penalties: Sequence[float] = PENALTIES,
    chunk_minutes: int = CHUNK_MINUTES,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Fit a model per target and ``penalty``; return ``n_train`` and raw-feature ``coefficients`` and ``intercepts``.

    Each model minimises the mean log-loss plus half the penalty times the squared L2 norm of its weights
    on standardised features. ``converged`` is false if it did not converge within ``max_passes``.
    """
    examples = examples.select(
        "target_id",
        period_index("anchor_ts", MINUTE).alias("minute"),
        "label",
        "features",
    )
    target_stats, chunks = _chunk_examples(examples, chunk_minutes)
    chunk_cols = "labels", "features", "mean", "deviation"

    chunk_fits = _apply_row_udf(
        partial(_fit_chunk, penalties),
        "penalty ARRAY<DOUBLE>, part ARRAY<ARRAY<DOUBLE>>",
        *chunk_cols,
        "n_train",
    )
    exploded_fits = F.inline(F.arrays_zip("fits.penalty", "fits.part"))
    weighted_fits = chunks.withColumn("fits", chunk_fits).select(
        "target_id", "chunk", exploded_fits
    )
    initial_state = _apply_row_udf(
        lambda row: Search.starting_at(row.parts.sum(axis=0)),
        _SEARCH_STATE_SCHEMA,
        "parts",
    )
    search_states = checkpoint_dataframe(
        _collect_chunk_results(weighted_fits).select(
            *_FIT_KEYS, initial_state.alias("search")
        )
    )

    for pass_index in range(max_passes):
        unconverged = search_states.where("NOT search.converged")
        if unconverged.isEmpty():
            break
        # Skip the Hessian on the first pass, since the initial weights are often already optimal.
        loss_stats = _apply_row_udf(
            partial(_compute_chunk_statistics, pass_index > 0),
            "part ARRAY<DOUBLE>",
            *chunk_cols,
            "search.weights",
            "search.step",
        )
        active_chunks = repartition_for_cpu(
            chunks.join(never_broadcast(unconverged), "target_id"), *_FIT_KEYS, "chunk"
        )
        collected_stats = _collect_chunk_results(
            active_chunks.select(*_FIT_KEYS, "chunk", loss_stats["part"].alias("part"))
        ).join(unconverged, _FIT_KEYS)
        updated_states = collected_stats.select(
            *_FIT_KEYS,
            _apply_row_udf(
                _take_step, _SEARCH_STATE_SCHEMA, "search.*", "parts", "penalty"
            ).alias("search"),
        )
        search_states = checkpoint_dataframe(
            search_states.where("search.converged")
            .unionByName(updated_states)
            .hint("rebalance")
        )

    unscale_cols = "search.weights", "mean", "deviation"
    model = _apply_row_udf(
        lambda row: unscale_weights(row.weights, row.mean, row.deviation),
        _MODEL_SCHEMA,
        *unscale_cols,
    )
    fitted_models = search_states.join(
        never_broadcast(target_stats), "target_id"
    ).withColumn("model", model)
    return fitted_models.select(*_FIT_KEYS, "model.*", "n_train", "search.converged")


def tune_penalty(
    examples: DataFrame, latest_ts: datetime, penalties: Sequence[float] = PENALTIES
) -> DataFrame:
    """Train on all examples before the last hour, validate on that hour, and flag each target's ``chosen`` penalty.

    Selects the highest validation accuracy, breaking ties by the largest penalty.
    """
    examples = checkpoint_dataframe(examples.select(*EXAMPLE_COLUMNS))
    models = checkpoint_dataframe(
        fit_penalised(examples.where(~in_last_hour(latest_ts)), penalties)
    )
    if n_unconverged := models.where("NOT converged").count():
        _LOG.warning(
            "%d fits had not converged after %d passes and are used as they stood",
            n_unconverged,
            MAX_PASSES,
        )

    # Treat the intercept as the weight of an extra constant feature equal to 1.
    with_intercepts = F.zip_with("coefficients", "intercepts", F.array_append).alias(
        "coefficients"
    )
    held_out = examples.where(in_last_hour(latest_ts)).withColumn(
        "features", F.array_append("features", 1.0)
    )
    scoring_inputs = held_out.join(
        never_broadcast(models.select(*_FIT_KEYS, with_intercepts)), "target_id"
    )
    validation_metrics = (
        classify(scoring_inputs, *_FIT_KEYS, "anchor_ts", "label")
        .groupBy(*_FIT_KEYS)
        .agg(
            F.count("*").alias("n_valid"),
            fraction_where(F.col("predicted_class") == F.col("label")).alias(
                "accuracy"
            ),
        )
    )
    ranking_window = Window.partitionBy("target_id").orderBy(
        F.desc("accuracy"), F.desc("penalty")
    )
    return (
        models.join(never_broadcast(validation_metrics), _FIT_KEYS)
        .select(
            *_FIT_KEYS, "n_train", "n_valid", "coefficients", "intercepts", "accuracy"
        )
        .withColumn("chosen", F.row_number().over(ranking_window) == 1)
    )
