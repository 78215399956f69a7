"""Mix sources to target weights using pivotal sampling (dependent rounding).

Upsampling a source by 1.4x requires an expected 1.4 copies of each document. Rounding each count
independently would accumulate error and miss the target. Instead, pairs of documents randomly
redistribute their fractional word mass, preserving each expectation, until one has an integer copy
count. The other is paired again. Each task rounds all but one of a few thousand documents this way,
and the residuals are combined in a tree reduction, so no task has to hold an entire source.

See Deville and Tillé, "Unequal probability sampling without replacement through a splitting
method", 1998.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamcast.llm.frames import left_join_lookup
from jamcast.llm.texts import word_count
from jamcast.operators.skew import (
    find_hot_keys_from_counts,
    never_broadcast,
    salted_join,
)
from jamcast.parallel import pickle_module_by_value
from jamcast.sources.folders import checkpoint_dataframe

pickle_module_by_value(__name__)

MAX_EPOCHS = 3
FAN_IN = 2048


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float] = (1, 2, 3), *, source: str = "source"
) -> DataFrame:
    """Assign each source a ``weight`` by cycling ``pattern`` over the sources in code point order, nulls last."""
    sorted_sources = (
        docs.select(F.col(source).alias("name"))
        .distinct()
        .orderBy(F.asc_nulls_last("name"))
    )
    # The low 33 bits of the ID are the row index within the partition.
    row_index = F.monotonically_increasing_id() % (1 << 33)
    indexed = checkpoint_dataframe(
        sorted_sources.withColumns({"part": F.spark_partition_id(), "place": row_index})
    )
    partition_sizes = dict(indexed.groupBy("part").count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
        ),
    ]
    pattern_index = (F.get(F.lit(offsets), "part") + F.col("place")) % len(pattern)
    weight = F.get(
        F.lit([float(weight) for weight in pattern]), pattern_index.cast("int")
    )
    return indexed.select(F.col("name").alias(source), weight.alias("weight"))


def _with_target_sizes(
    sources: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` by water-filling: multiply each ``weight`` by a common scale factor, increased until
    the uncapped sources absorb the excess from those at capacity."""
    capacity = max_epochs * F.col("source_size")
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = capacity <= scale * weight
        sums = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, weight)),
        )
        total_size, capped_size, uncapped_weight = (
            value or 0 for value in sums.first()
        )
        next_scale = (
            (total_share * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn(
                "target", F.least(capacity, scale * weight).cast("double")
            )
        scale = next_scale


def pivotal_sample(
    mass: np.ndarray, capacity: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Redistribute ``mass`` until at most one entry lies strictly between 0 and its ``capacity``.

    Both the total and each entry's expected value are preserved.
    """
    mass, pending = mass.copy(), np.arange(len(mass))
    while (
        len(
            pending := pending[
                (mass[pending] > 0) & (mass[pending] < capacity[pending])
            ]
        )
        > 1
    ):
        left, right = pending[: len(pending) // 2 * 2].reshape(-1, 2).T
        pair_mass = mass[left] + mass[right]
        max_left = np.minimum(capacity[left], pair_mass)
        max_right = np.minimum(capacity[right], pair_mass)
        min_left = pair_mass - max_right
        select_left = (
            rng.random(len(left)) * (max_left - min_left) < mass[left] - min_left
        )
        mass[left] = np.where(select_left, max_left, min_left)
        mass[right] = np.where(select_left, pair_mass - max_left, max_right)
    return mass


def _round_hierarchically(units: DataFrame, n_nodes: int, fan_in: int) -> DataFrame:
    """Round the sampling units per source and ``node``, passing each node's residual to the next tree level."""

    def round_node(node: pa.Table) -> pa.Table:
        node = node.sort_by("lot")
        rng = np.random.default_rng([node["lot"][0].as_py() % 2**64, n_nodes])
        mass = pivotal_sample(node["extra"].to_numpy(), node["room"].to_numpy(), rng)
        return node.set_column(
            node.column_names.index("extra"), "extra", pa.array(mass)
        )

    rounded = units.groupBy("source", "node").applyInArrow(round_node, units.schema)
    if n_nodes <= 1:
        return rounded
    rounded = checkpoint_dataframe(rounded)
    is_residual = F.expr("extra > 0 AND extra < room")
    residuals = rounded.where(is_residual).withColumn(
        "node", F.expr(f"node DIV {fan_in}")
    )
    return rounded.where(~is_residual).unionByName(
        _round_hierarchically(residuals, math.ceil(n_nodes / fan_in), fan_in)
    )


def with_copy_counts(
    docs: DataFrame,
    weights: DataFrame,
    *,
    id_column: str = "doc_id",
    source: str = "source",
    size: Column | None = None,
    total_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    fan_in: int = FAN_IN,
    output: str = "mix",
) -> DataFrame:
    """Add the struct ``output``: a document's ``size`` and ``copies``, its source's ``source_size`` and ``target``.

    ``weights`` must contain the ``source`` column and ``weight``. A budget of ``total_share`` of the corpus size
    is allocated by weight. Each source is capped at ``max_epochs`` times its size, and the excess is redistributed
    to the others. ``size`` defaults to the word count of ``text``. The total size of a source's copies is
    within half a document of its target. Copy counts are deterministic for the same rows and ``seed``,
    regardless of partitioning.

    A null source is treated like any other. Sources without a positive weight get no copies, nor do
    documents whose size is null or 0. Rows with the same ID (including null), source and size are all
    counted, and are rounded together as a single large document.
    """
    if fan_in < 2:
        raise ValueError("a node of the tree needs at least two children")
    doc_size = F.greatest(
        (word_count("text") if size is None else size).cast("long"), F.lit(0)
    )
    # Wrap the source in an array to make joins on it null-safe.
    key = F.struct(
        F.col(id_column).alias("id"),
        F.array(source).alias("source"),
        doc_size.alias("size"),
    )
    units = checkpoint_dataframe(
        docs.groupBy(key.alias("key"))
        .count()
        .selectExpr("key", "key.size * count AS room")
    )
    units = units.withColumn("source", F.col("key.source"))

    weights_by_source = weights.where("weight > 0 AND NOT isnan(weight)").groupBy(
        F.array(source).alias("source")
    )
    sources = checkpoint_dataframe(
        units.groupBy("source")
        .agg(F.sum("room").alias("source_size"), F.count("*").alias("count"))
        .join(
            never_broadcast(weights_by_source.agg(F.max("weight").alias("weight"))),
            "source",
            "left",
        )
        .fillna(0, "weight")
    )
    targets = _with_target_sizes(sources, total_share, max_epochs)

    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    key_hash = F.xxhash64("key", F.lit(seed))
    hot_keys = find_hot_keys_from_counts(sources.select("source", "count"), fan_in)
    leaves = salted_join(
        units, targets, ["source"], spread_by="key", hot=hot_keys
    ).select(
        *units.columns,
        "source_size",
        "target",
        F.floor(sampling_rate).alias("whole"),
        (sampling_rate % 1 * F.col("room")).alias("extra"),
        key_hash.alias("lot"),
        F.pmod(key_hash, F.ceil(F.col("count") / fan_in)).alias("node"),
    )
    max_unit_count = sources.agg(F.max("count")).first()[0] or 0
    # Each source's final residual cannot be paired, so round it to the nearest integer copy count.
    copies = F.expr("whole + if(extra > room / 2, 1, 0) AS copies")
    copy_counts = _round_hierarchically(
        leaves, math.ceil(max_unit_count / fan_in), fan_in
    ).select("key", F.struct("key.size", copies, "source_size", "target").alias(output))
    return left_join_lookup(docs, key, never_broadcast(copy_counts))


def mix_corpus(docs: DataFrame, weights: DataFrame, **options: object) -> DataFrame:
    """Repeat each row by its count from :func:`with_copy_counts`, numbering the copies from 1 in ``epoch``."""
    docs_with_counts = with_copy_counts(docs, weights, output="epoch", **options)
    copies = F.col("epoch.copies")
    return docs_with_counts.withColumn(
        "epoch", F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies)))
    )
