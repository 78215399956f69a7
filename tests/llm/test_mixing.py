"""Test source mixing against hand-computed targets, and check the invariants of pivotal sampling."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from jamcast.llm import mixing, queries
from jamcast.parallel import run_concurrently
from tests.compare import assert_rows, to_sorted_rows
from tests.llm.corpus import DOCUMENTS
from tests.tables import create_df

QUERY = queries.source_mix


def test_sizes_and_samples_edge_case_rows(result_on, odd_corpus):
    result = result_on(odd_corpus)
    sizes = [
        (doc_id, len((text or "").encode().split())) for doc_id, text, *_ in DOCUMENTS
    ]
    assert_rows(result.select(["doc_id", "size"]), sizes)
    by_source = result.to_pandas().groupby("source", dropna=False)
    assert by_source.target.first().sum() == pytest.approx(
        sum(size for _, size in sizes)
    )
    assert (by_source["size"].sum() == by_source.source_size.first()).all()
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max()
    ).all()
    assert by_source.copies.max().max() == 3


def test_empty_corpus_returns_no_rows(result_on, empty_corpus):
    assert result_on(empty_corpus).num_rows == 0


def test_pivotal_sampling_preserves_total_and_expected_values():
    rng = np.random.default_rng(1)
    capacities = rng.integers(1, 50, 21)
    allocations = capacities * rng.random(21)
    samples = np.array(
        [mixing.pivotal_sample(allocations, capacities, rng) for _ in range(2000)]
    )
    assert samples.sum(axis=1) == pytest.approx(allocations.sum())
    assert ((samples > 0) & (samples < capacities)).sum(axis=1).max() == 1
    assert samples.mean(axis=0) / capacities == pytest.approx(
        allocations / capacities, abs=0.04
    )


def test_weights_cycle_over_sources_in_code_point_order(spark):
    sources = ["", "B", "a", "a10", "a2", "￿", "😀", None]
    docs = create_df(spark, "source STRING", zip(sources[::-1] * 2))
    assert_rows(mixing.assign_cyclic_weights(docs), zip(sources, [1.0, 2.0, 3.0] * 3))


def test_multilevel_sampling_meets_capped_targets_regardless_of_partitioning(spark):
    rng = Random(2)
    sizes_by_source = {
        "hot": [rng.randint(1, 9) for _ in range(200)],
        "next": [2] * 90,
        "tiny": [5, 5],
        "unweighted": [7],
    }
    rows = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    docs = create_df(
        spark,
        "doc_id BIGINT, source STRING, n BIGINT",
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
    )
    weights_df = create_df(
        spark,
        "source STRING, weight DOUBLE",
        [("hot", 1), ("next", 1), ("tiny", 2), ("absent", 9)],
    )

    def make_mix_job(df):
        return lambda: to_sorted_rows(
            mixing.mix_corpus(df, weights_df, size=F.col("n"), fan_in=8)
        )

    result, repartitioned_result = run_concurrently(
        spark,
        make_mix_job(docs),
        make_mix_job(docs.orderBy(F.desc("doc_id")).repartition(3)),
    )
    assert result == repartitioned_result
    sampled_sizes = Counter()
    for _, source, size, _ in result:
        sampled_sizes[source] += size
    # "tiny" hits its cap immediately, and redistributing its excess brings "next" to its cap too.
    assert (
        sampled_sizes["tiny"],
        sampled_sizes["next"],
        sampled_sizes["unweighted"],
    ) == (30, 540, 0)
    assert abs(sampled_sizes["hot"] - (sum(size for _, size in rows) - 570)) <= 9 / 2
    assert sorted(epoch for _, source, _, epoch in result if source == "tiny") == [
        1,
        1,
        2,
        2,
        3,
        3,
    ]
