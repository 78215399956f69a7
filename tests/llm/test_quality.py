"""Test the quality classifier's numerical correctness and its accuracy on held-out labels."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from jamcast.llm import byte_network, quality, queries
from tests.compare import assert_rows, to_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS,
    GOOD_IDS,
    JUNK_IDS,
    LABELS,
    generate_low_quality_text,
    generate_prose,
    texts,
    write_corpus,
)
from tests.tables import create_df

QUERY = queries.quality_scores


def _is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_scores_every_edge_case_row(result_on, odd_corpus):
    rows = to_sorted_rows(result_on(odd_corpus))
    assert len(rows) == len(DOCUMENTS)
    for doc_id, held_out, score, predicted in rows:
        assert (
            held_out == _is_held_out(doc_id)
            and 0 <= score <= 1
            and predicted == (score >= 0.7)
        )
        if doc_id in GOOD_IDS or doc_id in JUNK_IDS:
            assert predicted == (doc_id in GOOD_IDS)


def test_empty_corpus_returns_no_rows(result_on, empty_corpus):
    assert result_on(empty_corpus).num_rows == 0


def test_scores_are_independent_of_held_out_labels_and_row_order(
    result_on, odd_corpus, tmp_path
):
    modified_labels = [
        (doc_id, 0 if _is_held_out(doc_id) else label) for doc_id, label in LABELS
    ]
    modified_corpus = write_corpus(
        tmp_path, documents=DOCUMENTS[::-1], labels=modified_labels[::-1]
    )
    assert_rows(result_on(modified_corpus), to_sorted_rows(result_on(odd_corpus)))


def test_held_out_recall_is_high_for_each_class(result_on, sample_dir):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    held_out = result_on(sample_dir).to_pandas().query("held_out").merge(labels)
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9


@pytest.mark.parametrize(
    ("labels", "n_kept"), [([], 2), ([(0, 1), (1, 1)], 2), ([(0, 0)], 0)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(spark, labels, n_kept):
    docs = texts(spark, ["a", None])
    model = quality.train_quality_model(
        docs, create_df(spark, "doc_id BIGINT, quality INT", labels)
    )
    assert quality.filter_by_quality(docs, model).count() == n_kept


def test_training_uses_every_part_of_long_text(spark):
    # Synthetic data: texts of 36 chunks, plus copies that are corrupted everywhere except in every fifth chunk.
    stride = byte_network.STRIDE
    width = byte_network.CHUNK_BYTES
    clean_texts = [
        generate_prose(seed, 2000)
        .encode("ascii", "ignore")
        .decode()[: 35 * stride + width]
        for seed in range(8)
    ]
    corrupted_texts = [
        "".join(
            char if i % (5 * stride) < width else "#" for i, char in enumerate(text)
        )
        for text in clean_texts
    ]
    docs = texts(spark, clean_texts + corrupted_texts)
    labels = [(doc_id, int(doc_id < 8)) for doc_id in range(16)]
    model = quality.train_quality_model(
        docs, create_df(spark, "doc_id BIGINT, quality INT", labels)
    )
    assert sorted(
        row.doc_id for row in quality.filter_by_quality(docs, model).collect()
    ) == list(range(8))


@pytest.fixture(scope="module")
def examples():
    input_texts = [
        generate_prose(seed, 60) if seed % 5 else generate_low_quality_text(seed)
        for seed in range(60)
    ]
    return [
        byte_network.chunk_texts([text.encode()])[0] for text in input_texts
    ], np.sign(np.arange(60) % 5)


def test_start_and_end_of_long_text_are_weighted_equally(examples):
    network = byte_network.fit(*examples, steps=60, seed=1)
    good = generate_prose("start", 3000)
    bad = generate_low_quality_text(0, 30_000)
    input_texts = [text.encode() for text in (good, good + bad, bad + good)]
    good_only, good_first, good_last = byte_network.predict_probabilities(
        network, byte_network.build_lookup_tables(network), input_texts
    )
    assert (
        good_only > 0.9
        and good_first < 0.3
        and good_first == pytest.approx(good_last, abs=0.01)
    )


@pytest.mark.parametrize("length", [0, 255, 256, 257, 504, 505, 2000])
def test_chunks_cover_every_filter_window(length):
    text = np.random.default_rng(length).bytes(length)
    width = byte_network.FILTER_BYTES
    chunks, counts = byte_network.chunk_texts([b"other", text])
    text_chunks = [chunk.tobytes() for chunk in chunks[1:]]
    assert counts[1] == len(text_chunks) >= 1
    assert all(
        any(text[start : start + width] in chunk for chunk in text_chunks)
        for start in range(length)
    )


def test_gradient_matches_finite_differences_of_cross_entropy(examples):
    network = byte_network.fit(*examples, steps=2, seed=1)
    input_texts = [
        generate_prose(1, 90).encode(),
        generate_low_quality_text(3).encode(),
    ]
    labels = np.array([1, 0])

    def compute_loss(weights):
        probabilities = byte_network.predict_probabilities(
            weights, byte_network.build_lookup_tables(weights), input_texts
        )
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    chunks = [
        byte_network.mark_repeated_bytes(byte_network.chunk_texts([text])[0])
        for text in input_texts
    ]
    gradients = byte_network.compute_gradient(network, chunks, labels)
    for name, gradient in gradients._asdict().items():
        delta = 1e-3 * gradient / np.linalg.norm(gradient)
        loss_plus, loss_minus = (
            compute_loss(
                network._replace(**{name: getattr(network, name) + sign * delta})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2e-3 == pytest.approx(
            np.linalg.norm(gradient), rel=0.03
        )
