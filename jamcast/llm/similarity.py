"""Exact Jaccard similarity self-join of documents over word shingles.

Uses prefix filtering: with shingles in a global order, rarest first, two similar sets must share a
shingle in their short prefixes. Those shingles are the join keys. The length, positional and bitmap
filters prune candidate pairs within the join. The full sets are then fetched, and each remaining
pair goes through the suffix filter and verification once.

A large group of near-duplicates has a quadratic number of edges, but very few of them are needed to
identify the group. :func:`with_duplicate_group` therefore joins in rounds. Each round compares every
set with a bounded number of candidates, and the next round skips pairs that are already connected.
Iteration stops when no unchecked candidates remain, so the groups are exact.

See Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008, and
Sandes, Teodoro and Melo, "Bitmap filter: speeding up exact set similarity joins", 2020.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamcast.llm.frames import (
    left_join_lookup,
    filter_and_deduplicate,
    release_shuffles,
    materialize,
)
from jamcast.llm.shingles import (
    BITMAP_WORDS,
    ShingleSets,
    build_shingle_sets,
    approx_document_frequency,
)
from jamcast.llm.texts import content_hash, document_key
from jamcast.llm.words import RaggedArray
from jamcast.operators.components import connected_components
from jamcast.operators.skew import (
    ROWS_PER_SHARD,
    find_hot_keys_from_counts,
    find_hot_keys,
    never_broadcast,
    salted_join,
)
from jamcast.parallel import pickle_module_by_value
from jamcast.sources.files import empty_dataframe

pickle_module_by_value(__name__)

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# In the first round, sets that share a prefix shingle are compared within random buckets (cells) of about this size.
CELL_SIZE = 16
# Approximate candidates per set and prefix shingle in the second round, and the growth factor for each later round.
SECOND_REACH, REACH_GROWTH = 512, 16
# From the second round on, the join is split into tiles with about this many sets per side.
TILE_SIDE = 512
SUFFIX_PARTS = 8


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(10_000)


def _build_prefix_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per set and prefix ``token``, with the ``previous`` token and the remaining count (``rest``)."""
    min_overlap = f"(n_shingles * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
    prefix = f"slice(tokens, 1, int(size(tokens) - {min_overlap}) + 1)"
    return sets.selectExpr(
        "node",
        "n_shingles AS n",
        "n_shingles - size(tokens) AS n_unique",
        *(f"bitmap[{word}] AS bits{word}" for word in range(BITMAP_WORDS)),
        f"inline(transform({prefix}, (t, i) -> (t token, get(tokens, i - 1) previous, size(tokens) - i rest)))",
    )


def _n_cells() -> Column:
    return F.ceil(approx_document_frequency("token") / CELL_SIZE)


def _random_per_set(seed: float) -> Column:
    """Return a pseudorandom value between 0 and 1 for each set, shared by all its tokens."""
    return F.xxhash64("node", F.lit(seed)) / 2.0**64 + 0.5


def _filter_candidate_pairs(pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct pairs ``node`` < ``other`` that pass the length, positional and bitmap filters.

    ``pairs`` holds postings ``x`` and ``y`` joined on token. A pair is evaluated at its first shared token,
    so rows where the previous token also matches are skipped.
    """
    a, b = threshold.numerator, threshold.denominator
    hamming_distance = " + ".join(
        f"bit_count(x.bits{word} ^ y.bits{word})" for word in range(BITMAP_WORDS)
    )
    length_filter = f"{b} * least(x.n, y.n) >= {a} * greatest(x.n, y.n)"
    positional_filter = f"{a + b} * least(x.rest, y.rest) >= {a} * (x.n + y.n)"
    bitmap_filter = f"{a + b} * (x.n_unique + y.n_unique + {hamming_distance}) <= {b - a} * (x.n + y.n)"
    return (
        pairs.where("(x.previous = y.previous) IS NOT TRUE")
        .where(f"{length_filter} AND {positional_filter} AND {bitmap_filter}")
        .selectExpr(
            "least(x.node, y.node) AS node", "greatest(x.node, y.node) AS other"
        )
        .distinct()
    )


def _generate_initial_candidates(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs that share a token and a cell. A rare token has one cell, so it is fully covered.

    For other tokens, each set is assigned to two random cells, so that edges connect across many cells.
    """
    first_cell, second_cell = (
        F.floor(_random_per_set(seed) * _n_cells()) % _n_cells() for seed in (-1, -2)
    )
    cells = F.when(
        _n_cells() > 1, F.array(first_cell, _n_cells() + second_cell)
    ).otherwise(F.array(first_cell))
    bucketed = postings.withColumn("cell", F.explode(cells))
    pairs = bucketed.alias("x").join(
        never_broadcast(bucketed.alias("y")), ["token", "cell"]
    )
    return _filter_candidate_pairs(pairs.where("x.node < y.node"), threshold)


def _get_unresolved_postings(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Return the postings of tokens whose sets still span multiple components.

    Adds the set's ``component``, the token's set ``count``, its largest component (``main``), and the
    number of its sets outside that component (``n_outside``).
    """
    n_shards = F.ceil(approx_document_frequency("token") / ROWS_PER_SHARD)
    labelled = postings.join(components, "node", "left").withColumns(
        {
            "component": F.coalesce("component", "node"),
            "shard": F.pmod(F.xxhash64("node"), n_shards),
        }
    )
    token_stats = (
        labelled.groupBy("token", "component")
        .count()
        .groupBy("token")
        .agg(
            F.sum("count").alias("count"),
            F.max(F.struct("count", "component")).alias("largest"),
        )
        .selectExpr(
            "token",
            "count",
            "largest.component AS main",
            "count - largest.count AS n_outside",
        )
        .where("n_outside > 0")
        .withColumn("shard", F.explode(F.sequence(F.lit(0), n_shards - 1)))
    )
    return materialize(labelled.join(never_broadcast(token_stats), ["token", "shard"]))


def _generate_cross_component_candidates(
    postings: DataFrame, threshold: Fraction, fanout: float
) -> DataFrame:
    """Return cross-component candidate pairs that share a token in :func:`_get_unresolved_postings`.

    Sets outside a token's largest component are joined to a random ``fanout / n_outside`` fraction of its
    sets. This covers every set for most tokens, and yields at most ``fanout`` pairs per set for any token.
    """
    sample_rate = F.least(F.lit(1.0), fanout / F.col("n_outside"))
    n_rows = F.ceil(F.col("n_outside") / TILE_SIDE)
    n_columns = F.ceil(F.col("count") * sample_rate / TILE_SIDE)
    randomized = postings.withColumns(
        {"draw": _random_per_set(fanout), "n_rows": n_rows, "n_columns": n_columns}
    )
    outside_main = randomized.where("component != main").selectExpr(
        "*",
        "pmod(xxhash64(node), n_rows) AS row",
        "explode(sequence(0, n_columns - 1)) AS column",
    )
    sampled = randomized.where(F.col("draw") <= sample_rate).selectExpr(
        "*",
        "explode(sequence(0, n_rows - 1)) AS row",
        "pmod(xxhash64(node), n_columns) AS column",
    )
    pairs = outside_main.alias("x").join(
        never_broadcast(sampled.alias("y")), ["token", "row", "column"]
    )
    cross_component_pairs = pairs.where(
        "x.component != y.component AND (y.component = y.main OR y.draw <= x.draw)"
    )
    return _filter_candidate_pairs(cross_component_pairs, threshold)


def overlap_bound(left: np.ndarray, right: np.ndarray, min_overlap: int) -> int:
    """Return the suffix filter's upper bound on the overlap of two sorted token sets.

    Both sets are partitioned by binary search at a few pivots from the suffix of ``left``. The overlap of
    each pair of partitions is at most the size of the smaller one.
    """
    suffix = left[-min_overlap:]
    pivots = suffix[:: math.ceil(len(suffix) / SUFFIX_PARTS)]
    sizes = (
        np.diff(np.searchsorted(tokens, pivots), prepend=0, append=len(tokens))
        for tokens in (left, right)
    )
    return int(np.minimum(*sizes).sum())


def _count_overlaps(lefts: pa.Array, rights: pa.Array, needed: pa.Array) -> pa.Array:
    """Return the number of tokens shared by each pair of sets, or null if it is below ``needed``."""

    def count_overlap(
        left: np.ndarray, right: np.ndarray, min_overlap: int
    ) -> int | None:
        if overlap_bound(left, right, min_overlap) < min_overlap:
            return None
        n_shared = np.count_nonzero(
            right.take(np.searchsorted(right, left), mode="clip") == left
        )
        return n_shared if n_shared >= min_overlap else None

    return pa.array(
        map(
            count_overlap,
            RaggedArray.from_arrow(lefts),
            RaggedArray.from_arrow(rights),
            needed.to_pylist(),
        ),
        pa.int64(),
    )


def _verify(
    candidates: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    *,
    are_even: bool = False,
) -> DataFrame:
    """Add each candidate pair's Jaccard ``similarity``, or null if it is below the threshold.

    Sets that appear in many pairs are salted across tasks. Set ``are_even`` to skip this for unskewed candidates.
    """
    endpoints = candidates.selectExpr(
        "node", "other", "explode(array(node, other)) AS member"
    )
    members = sets.selectExpr("node AS member", "n_shingles", "tokens")
    hot_keys = find_hot_keys(
        endpoints.where("false") if are_even else endpoints, ["member"], TILE_SIDE
    )
    paired = (
        salted_join(
            endpoints, members, ["member"], spread_by="node, other", hot=hot_keys
        )
        .repartition("node", "other")
        .groupBy("node", "other")
        .agg(F.collect_list("tokens").alias("both"), F.sum("n_shingles").alias("total"))
    )
    a, b = threshold.numerator, threshold.denominator
    token_sets = F.col("both")
    min_overlap = F.expr(f"({a} * total + {a + b - 1}) DIV {a + b}")
    overlap = F.arrow_udf(_count_overlaps, "BIGINT")(
        token_sets[0], token_sets[1], min_overlap
    )
    return materialize(
        paired.select(
            "node", "other", (overlap / (F.col("total") - overlap)).alias("similarity")
        )
    )


def _label_components(checked_pairs: DataFrame) -> DataFrame:
    edges = checked_pairs.where("similarity IS NOT NULL").selectExpr(
        "string(node) AS node", "string(other) AS other"
    )
    return materialize(
        connected_components(edges).selectExpr("bigint(node)", "bigint(component)")
    )


def _find_components(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the connected ``component`` of every ``node`` with at least one edge in the similarity graph."""
    postings = _build_prefix_postings(sets, threshold)
    checked_pairs = _verify(
        _generate_initial_candidates(postings, threshold),
        sets,
        threshold,
        are_even=True,
    )
    components = _label_components(checked_pairs)
    pending = postings.where(_n_cells() > 1)
    fanout = SECOND_REACH
    while (
        not pending.isEmpty()
        and not (unresolved := _get_unresolved_postings(pending, components)).isEmpty()
    ):
        new_pairs = _generate_cross_component_candidates(
            unresolved, threshold, fanout
        ).join(checked_pairs, ["node", "other"], "left_anti")
        checked_pairs = checked_pairs.unionByName(_verify(new_pairs, sets, threshold))
        pending = unresolved.where(F.col("n_outside") > fanout).select(
            *postings.columns
        )
        components = _label_components(checked_pairs)
        fanout = fanout * REACH_GROWTH
    return components


def _filter_linkable_sets(shingled: ShingleSets) -> DataFrame:
    return shingled.sets.where("size(bitmap) > 0")


def find_similar_pairs(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    n_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return all similar pairs of distinct texts as ``id`` <= ``other_id`` and their ``similarity``.

    Each text is identified by its lowest document id. See :func:`with_duplicate_group` for the match criteria.
    """
    exact_threshold = _to_fraction(threshold)
    shingled = build_shingle_sets(docs, id_column, text, n_words, exact_threshold)
    sets = _filter_linkable_sets(shingled)
    postings = _build_prefix_postings(sets, exact_threshold)
    empty_components = empty_dataframe(
        docs.sparkSession, "node BIGINT, component BIGINT"
    )
    edges = _verify(
        _generate_cross_component_candidates(
            _get_unresolved_postings(postings, empty_components),
            exact_threshold,
            math.inf,
        ),
        sets,
        exact_threshold,
    ).dropna()
    ids = sets.join(shingled.texts, "key").select("node", "id")
    edges_with_ids = edges.join(ids, "node").join(
        ids.toDF("other", "other_id"), "other"
    )
    return edges_with_ids.selectExpr(
        "least(id, other_id) AS id", "greatest(id, other_id) AS other_id", "similarity"
    )


def with_duplicate_group(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    n_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    output: str = "group",
) -> DataFrame:
    """Add a struct column ``output`` with the document's ``n_shingles`` and its duplicate group's ``id`` and ``size``.

    A shingle is ``n_words`` consecutive whitespace-delimited words, with ASCII letters lowercased; a shorter
    text is a single shingle. Two documents match if the Jaccard similarity of their shingle sets is at least
    ``threshold``. A group is a connected component of matches, identified by its lowest document id.
    ``is_first`` flags the document with that id. ``text_id`` is the lowest id among documents with identical
    text, and represents the document in :func:`find_similar_pairs`.

    A text that is null or has no words has no shingles and forms a singleton group. Duplicate rows are counted
    and match each other. A null id is matched as usual, but becomes the group id only if the group has no other.
    """
    exact_threshold = _to_fraction(threshold)
    shingled = build_shingle_sets(docs, id_column, text, n_words, exact_threshold)
    members = materialize(
        shingled.texts.join(shingled.sets.select("key", "node", "n_shingles"), "key")
        .join(
            _find_components(_filter_linkable_sets(shingled), exact_threshold),
            "node",
            "left",
        )
        .selectExpr(
            "key", "id", "count", "n_shingles", "coalesce(component, node) AS component"
        )
    )
    first_member = F.expr("min((isnull(id), id, key)) AS first")
    groups = members.groupBy("component").agg(
        first_member, F.sum("count").alias("size")
    )
    groups_by_text = salted_join(
        members, groups, ["component"], spread_by="key"
    ).select(
        "key",
        F.expr(
            "struct(n_shingles, first.id, size, id AS text_id, first.key = key AS has_first)"
        ).alias(output),
    )
    doc_id = F.col(id_column)
    hot_keys = find_hot_keys_from_counts(
        shingled.texts.select("key", "count"), TILE_SIDE
    )
    joined = left_join_lookup(
        docs,
        content_hash(text),
        never_broadcast(groups_by_text),
        hot=hot_keys,
        spread_by=doc_id,
    )

    text_group = F.col(output)
    is_empty = text_group.n_shingles == 0
    group = F.struct(
        text_group.n_shingles.alias("n_shingles"),
        F.when(is_empty, doc_id).otherwise(text_group.id).alias("id"),
        F.when(is_empty, 1).otherwise(text_group["size"]).alias("size"),
        F.when(is_empty, doc_id).otherwise(text_group.text_id).alias("text_id"),
        (is_empty | (text_group.has_first & doc_id.eqNullSafe(text_group.id))).alias(
            "is_first"
        ),
    )
    return joined.withColumn(output, group)


def drop_near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text: str = "text", **options: object
) -> DataFrame:
    """Keep one row with the lowest id per :func:`with_duplicate_group` group, even if that row is duplicated."""
    key = document_key(id_column, text)
    keyed = docs.select(key, id_column, text).toDF("key", "doc_id", "text")
    canonical_keys = materialize(
        with_duplicate_group(keyed, **options).where("group.is_first").select("key")
    )
    release_shuffles(docs.sparkSession)
    return filter_and_deduplicate(docs, key, canonical_keys)
