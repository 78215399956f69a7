"""Test the similarity join against a brute-force comparison of all document pairs."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jamcast.llm import queries, similarity
from tests.compare import assert_rows
from tests.llm.corpus import DOCUMENTS, generate_prose, replace_words, texts

QUERY = queries.near_duplicate_groups


def _reference_shingles(text, n_words=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words + 1, bool(words)))
    }


def _reference_similar_pairs(shingle_sets, threshold=Fraction(4, 5)):
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(left & right)) and overlap >= threshold * (
            len(left) + len(right) - overlap
        ):
            yield i, j, overlap / (len(left) + len(right) - overlap)


def _reference_clusters(doc_ids, input_texts):
    shingle_sets = list(map(_reference_shingles, input_texts))
    clusters = [{row} for row in range(len(doc_ids))]
    for i, j, _ in _reference_similar_pairs(shingle_sets):
        if clusters[i] is not clusters[j]:
            for row in (merged := clusters[i] | clusters[j]):
                clusters[row] = merged
    min_doc_ids = (
        min((doc_ids[row] for row in cluster if doc_ids[row] is not None), default=None)
        for cluster in clusters
    )
    return list(zip(doc_ids, map(len, shingle_sets), min_doc_ids, map(len, clusters)))


@pytest.fixture(scope="module")
def families():
    """Return distinct texts derived from one another by small edits, so that many pairs are near the threshold."""
    rng = Random(7)
    variants = [generate_prose(seed, 110) for seed in range(3)] + [
        generate_prose(seed, 12) for seed in range(3, 9)
    ]
    while len(variants) < 400:
        words = rng.choice(variants).split()
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = [
            f"edit{rng.randrange(9)}"
        ] * rng.randint(0, 9)
        variants.append(" ".join(words))
    # Add boundary cases: one pair with exactly 80% Jaccard similarity and one just below.
    return list(
        dict.fromkeys(
            [
                *variants,
                generate_prose("edge", 84),
                generate_prose("edge", 104),
                generate_prose("miss", 83),
                generate_prose("miss", 104),
            ]
        )
    )


def test_edge_case_groups_match_brute_force(result_on, odd_corpus):
    doc_ids, input_texts, *_ = zip(*DOCUMENTS)
    assert_rows(result_on(odd_corpus), _reference_clusters(doc_ids, input_texts))


def test_empty_corpus_returns_no_rows(result_on, empty_corpus):
    assert result_on(empty_corpus).num_rows == 0


def test_groups_are_exact_across_multiple_passes_and_tiles(
    spark, families, monkeypatch
):
    monkeypatch.setattr(similarity, "CELL_SIZE", 2)
    monkeypatch.setattr(similarity, "SECOND_REACH", 3)
    monkeypatch.setattr(similarity, "TILE_SIDE", 8)
    grouped_df = (
        similarity.with_duplicate_group(texts(spark, families))
        .select("doc_id", "group.*")
        .drop("text_id", "is_first")
    )
    assert_rows(grouped_df, _reference_clusters(range(len(families)), families))


def test_finds_each_pair_once_with_custom_shingle_size_and_threshold(spark, families):
    pairs_df = similarity.find_similar_pairs(
        texts(spark, families + families[:9]), n_words=3, threshold=0.65
    )
    assert_rows(
        pairs_df,
        _reference_similar_pairs(
            [_reference_shingles(text, 3) for text in families], Fraction(13, 20)
        ),
    )


def test_large_group_needs_few_verifications_per_document(spark, monkeypatch):
    original_verify = similarity._verify
    verified_pairs = []

    def verify_and_record(*args, **kwargs):
        pairs_df = original_verify(*args, **kwargs)
        verified_pairs.extend((pair.node, pair.other) for pair in pairs_df.collect())
        return pairs_df

    monkeypatch.setattr(similarity, "_verify", verify_and_record)
    near_duplicates = [
        f"{replace_words(generate_prose('template', 200), [n % 200])} copy{n}"
        for n in range(2000)
    ]
    near_duplicates += [f"{generate_prose('form', 200)} copy{n}" for n in range(2000)]
    assert_rows(
        similarity.drop_near_duplicates(texts(spark, near_duplicates)),
        [(0, near_duplicates[0]), (2000, near_duplicates[2000])],
    )
    assert len(set(verified_pairs)) == len(verified_pairs) < 30 * len(near_duplicates)


@settings(database=None, deadline=None)
@given(
    st.sets(st.integers(0, 40), min_size=1),
    st.sets(st.integers(0, 40)),
    st.integers(1, 40),
)
def test_suffix_filter_never_underestimates_overlap(left, right, min_overlap):
    bound = similarity.overlap_bound(
        np.array(sorted(left)), np.array(sorted(right)), min_overlap
    )
    assert len(left & right) <= bound <= min(len(left), len(right))


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        similarity.with_duplicate_group(texts(spark, ["a"]), threshold=80)
