"""Pooled models shared across the network, trained with Spark ML on examples from all targets.

The length of ``related_ids`` varies by target, so each example is first converted to a fixed-width
input vector: the target's lagged speeds, plus the level and trend of its two neighbours on each
side in the list, which is ordered along the road. IDs are not used as features.
"""

from datetime import datetime

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamcast.functions.speeds import (
    MISSING_SPEED,
    N_CLASSES,
    class_to_congestion_status,
    is_congested,
    is_congested_class,
)
from jamcast.operators.examples import SPLIT_SEED, in_last_hour
from jamcast.operators.features import (
    MINUTE_WINDOW,
    extract_examples,
    build_speed_panels,
)
from jamcast.operators.skew import never_broadcast
from jamcast.sources.folders import (
    checkpoint_dataframe,
    create_atomically,
    list_folder_numbers,
)

# Offset of each neighbour from the target's position in related_ids.
_NEIGHBOUR_OFFSETS = {"second_before": -2, "before": -1, "after": 1, "second_after": 2}

# Lags in minutes before the anchor timestamp, most recent first.
_LAGS = range(1, MINUTE_WINDOW.lags + 1)


def _neighbour_positions(relations: DataFrame) -> DataFrame:
    """Return each neighbour's index, or null if out of bounds. A target missing from its list uses the midpoint."""
    centre_expr = "coalesce(nullif(array_position(related_ids, target_id), 0), (size(related_ids) + 1) / 2) - 1"
    centred = relations.selectExpr(
        "target_id", "size(related_ids) AS list_length", f"{centre_expr} AS centre"
    )
    position_exprs = []
    for name, offset in _NEIGHBOUR_OFFSETS.items():
        pos = f"int({'ceil' if offset < 0 else 'floor'}(centre + {offset}))"
        position_exprs.append(
            f"if({pos} BETWEEN 0 AND list_length - 1, {pos}, NULL) AS {name}"
        )
    return centred.selectExpr("target_id", "list_length", *position_exprs)


def _build_lagged_speed_exprs() -> list[str]:
    """Build SQL for the ``<position>_<lag>`` speeds of the target (``own``) and its neighbours; null if missing."""
    speed_exprs = {}
    for lag in _LAGS:
        period = MINUTE_WINDOW.lags - lag
        speed_exprs[f"own_{lag}"] = f"own_speeds[{period}]"
        speed_exprs |= {
            f"{name}_{lag}": f"get(features, {period} * list_length + {name})"
            for name in _NEIGHBOUR_OFFSETS
        }
    return [
        f"nullif({expr}, {MISSING_SPEED}D) AS {name}"
        for name, expr in speed_exprs.items()
    ]


def _build_input_exprs() -> list[str]:
    """Build SQL for the model inputs. A level is the latest known speed, falling back to the target's level."""
    target_level = f"coalesce(own_1, own_2, own_3, {MISSING_SPEED}D)"
    input_exprs = [
        target_level,
        *(f"coalesce(own_{lag}, {MISSING_SPEED}D)" for lag in _LAGS),
    ]
    input_exprs.append(
        f"({target_level} + coalesce(own_2, {target_level}) + coalesce(own_3, {target_level})) / 3"
    )
    for name in _NEIGHBOUR_OFFSETS:
        neighbour_level = f"coalesce({name}_1, {name}_2, {name}_3, {target_level})"
        trends = (f"coalesce({name}_{lag} - {name}_3, 0D)" for lag in (1, 2))
        input_exprs += [
            neighbour_level,
            f"{neighbour_level} - {target_level}",
            f"coalesce({name}_2, {target_level})",
            *trends,
        ]
    return input_exprs


def _to_pooled_inputs(vectors: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Derive the ``inputs`` array and the target's ``previous_speed`` from vectors joined to neighbour positions."""
    lagged_speeds = vectors.selectExpr(*passthrough_cols, *_build_lagged_speed_exprs())
    return lagged_speeds.selectExpr(
        *passthrough_cols,
        "own_1 AS previous_speed",
        f"array({', '.join(_build_input_exprs())}) AS inputs",
    )


def build_pooled_examples(buckets: DataFrame, relations: DataFrame) -> DataFrame:
    """Return all examples with columns ``target_id``, ``anchor_ts``, ``label``, ``previous_speed`` and ``inputs``."""
    panels = build_speed_panels(buckets, relations).join(
        never_broadcast(_neighbour_positions(relations)), "target_id"
    )
    return _to_pooled_inputs(
        extract_examples(panels), "target_id", "anchor_ts", "label"
    )


def _prepare_estimator_input(examples: DataFrame, n_classes: int) -> DataFrame:
    """Checkpoint the examples, convert ``inputs`` to ML vectors and attach label metadata.

    A random forest samples by row position. Examples are already partitioned by target, so sorting
    within partitions makes training deterministic regardless of shuffle order.
    """
    prepared = checkpoint_dataframe(
        examples.drop("previous_speed").sortWithinPartitions("target_id", "anchor_ts")
    )
    prepared = prepared.withColumn("inputs", array_to_vector("inputs"))
    return prepared.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    )


def _build_random_forest() -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="inputs", numTrees=10, maxDepth=7, maxBins=48, seed=SPLIT_SEED
    )


def _fit_and_publish(train: DataFrame, model_dir: str) -> None:
    if not train.isEmpty():
        spark = train.sparkSession
        next_version = (
            max(list_folder_numbers(spark, model_dir, "edition"), default=0) + 1
        )
        create_atomically(
            spark,
            f"{model_dir}/edition={next_version}",
            _build_random_forest().fit(train).save,
        )


def _classify(df: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_class`` using the latest model in ``model_dir``, or null if no model exists."""
    if versions := list_folder_numbers(df.sparkSession, model_dir, "edition"):
        scored = RandomForestClassificationModel.load(
            f"{model_dir}/edition={versions[-1]}"
        ).transform(df)
    else:
        scored = df.withColumn("prediction", F.lit(None))
    return scored.withColumn("predicted_class", F.col("prediction").cast("int"))


def publish_model(examples: DataFrame, model_dir: str) -> None:
    """Fit a speed classifier on :func:`build_pooled_examples` rows, if any, and publish it as the latest version."""
    _fit_and_publish(_prepare_estimator_input(examples, N_CLASSES), model_dir)


def classify_pooled(
    examples: DataFrame, latest_ts: datetime, model_dir: str
) -> DataFrame:
    """Fit and publish a classifier on :func:`build_pooled_examples` rows before the last hour, then score that hour."""
    prepared = _prepare_estimator_input(examples, N_CLASSES)
    is_test = in_last_hour(latest_ts)
    _fit_and_publish(prepared.where(~is_test), model_dir)
    predictions = _classify(prepared.where(is_test), model_dir)
    return predictions.selectExpr(
        "target_id", "anchor_ts", "int(label) AS label", "predicted_class"
    )


def forecast_pooled(
    vectors: DataFrame, relations: DataFrame, model_dir: str
) -> DataFrame:
    """Classify feature ``vectors`` with the latest model in ``model_dir``."""
    with_positions = vectors.join(
        never_broadcast(_neighbour_positions(relations)), "target_id"
    )
    model_inputs = _to_pooled_inputs(
        with_positions, "target_id", "anchor_ts"
    ).withColumn("inputs", array_to_vector("inputs"))
    return _classify(model_inputs, model_dir).select(
        "target_id", "anchor_ts", "predicted_class"
    )


def with_fallback(forecasts: DataFrame, fallbacks: DataFrame) -> DataFrame:
    """Fill null predictions from ``fallbacks``. ``model`` records the source: ``own``, ``pooled`` or null."""
    pooled_forecasts = fallbacks.withColumnRenamed("predicted_class", "pooled_class")
    model_source = F.when(F.isnotnull("predicted_class"), "own").when(
        F.isnotnull("pooled_class"), "pooled"
    )
    predicted_class = F.coalesce("predicted_class", "pooled_class")
    return forecasts.join(
        never_broadcast(pooled_forecasts), ["target_id", "anchor_ts"], "left"
    ).select(
        "target_id",
        "anchor_ts",
        model_source.alias("model"),
        predicted_class.alias("predicted_class"),
        class_to_congestion_status(predicted_class).alias("verdict"),
    )


def predict_congestion_onset(examples: DataFrame, latest_ts: datetime) -> DataFrame:
    """Return the congestion ``probability`` and actual ``jammed`` outcome for uncongested roads in the last hour.

    Trains on all earlier uncongested :func:`build_pooled_examples` rows. The probability is null
    unless the training set contains both classes.
    """
    onset_examples = examples.where(~is_congested("previous_speed")).withColumn(
        "label", is_congested_class("label").cast("int")
    )
    prepared = _prepare_estimator_input(onset_examples, n_classes=2)
    is_test = in_last_hour(latest_ts)
    train = prepared.where(~is_test)
    test = prepared.where(is_test)
    if train.agg(F.min("label") < F.max("label")).first()[0]:
        scored = (
            _build_random_forest()
            .fit(train)
            .transform(test)
            .withColumn("probability", vector_to_array("probability")[1])
        )
    else:
        scored = test.withColumn("probability", F.lit(None).cast("double"))
    return scored.selectExpr(
        "target_id", "anchor_ts", "label = 1 AS jammed", "probability"
    )
