"""Test alignment against a reference Smith-Waterman implementation, and detection of exact, edited and partial leaks."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jamcast.llm import contamination, queries
from tests.compare import assert_rows
from tests.llm.corpus import (
    DOCUMENTS,
    ITEM,
    index_by_doc_id,
    generate_prose,
    replace_words,
    texts,
)

QUERY = queries.benchmark_leaks

_WORD_IDS_STRATEGY = st.lists(st.integers(0, 3), max_size=15)


def _reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal = scores[i, j] + (2 if item[i] == passage[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max()


@settings(database=None, deadline=None)
@given(_WORD_IDS_STRATEGY, _WORD_IDS_STRATEGY)
def test_align_returns_optimal_score_and_span(item, passage):
    score, start, end = contamination.align(np.array(item), np.array(passage))
    assert (
        score
        == _reference_alignment_score(item, passage)
        == _reference_alignment_score(item, passage[start:end])
    )


def test_flags_edge_case_rows_by_their_own_text(result_on, odd_corpus):
    leaked = (True, 1, 1.0, 1)
    clean = (False, 0, 0.0, None)
    expected = [
        (doc_id, *(leaked if ITEM in (text or "") else clean))
        for doc_id, text, *_ in DOCUMENTS
    ]
    assert_rows(result_on(odd_corpus), expected)


def test_empty_corpus_has_no_leaks(result_on, empty_corpus):
    assert result_on(empty_corpus).num_rows == 0


def test_empty_benchmark_drops_no_documents(spark, empty_corpus):
    clean_df = contamination.drop_contaminated(
        texts(spark, [ITEM, None]), queries.read_table(spark, empty_corpus, "benchmark")
    )
    assert_rows(clean_df, [(0, ITEM), (1, None)])


def test_detects_edited_copies_but_not_templates_or_shuffled_text(spark):
    template = generate_prose("template", 25)
    frequent_item = generate_prose("widespread", 40)
    long_item = generate_prose("essay", 400)
    words = ITEM.split()
    items = {1: ITEM, 2: frequent_item, 3: long_item} | {
        n: f"{template} {generate_prose(n, 12)}" for n in range(10, 50)
    }
    cases = [
        (ITEM.upper().replace(" ", ",\n"), [1]),
        (replace_words(ITEM, range(3, 40, 4)), [1]),
        (
            " ".join(
                [
                    *words[:12],
                    *generate_prose("inserted", 9).split(),
                    *words[12:25],
                    *words[29:],
                ]
            ),
            [1],
        ),
        (" ".join(words[20:] + words[:20]), [1]),
        (" ".join(long_item.split()[200:225]), [3]),
        (f"{replace_words(ITEM, [9])} {items[10]}", [10, 1]),
        (" ".join(words[:7]), []),
        (" ".join(sorted(words)), []),
        (template, []),
        *[(replace_words(frequent_item, [5, 20, 35]), [2])] * 60,
    ]
    docs = texts(
        spark,
        [
            f"{generate_prose((n, 'a'), 50)} {text} {generate_prose((n, 'b'), 50)}"
            for n, (text, _) in enumerate(cases)
        ],
    )
    leaks = index_by_doc_id(
        contamination.with_contamination_matches(
            docs, texts(spark, items).toDF("item_id", "text")
        ),
        "leaks",
    )
    assert [[leak["item_id"] for leak in leaks[n]] for n in range(len(cases))] == [
        expected_ids for _, expected_ids in cases
    ]
    assert leaks[0] == [{"score": 1.0, "item_id": 1, "start": 50, "end": 90}]
    assert leaks[1][0]["score"] == pytest.approx((30 - 9 / 2) / 40)


def test_detection_is_independent_of_document_frequency(spark):
    # Synthetic data: benchmark items, and copies that are edited, halved, or left with a single matching trigram.
    items = [
        " ".join(f"item{n}word{position}" for position in range(24)) for n in range(12)
    ]
    edits = (
        lambda text: replace_words(text, range(3, 24, 4)),
        lambda text: " ".join(text.split()[:12]),
        lambda text: replace_words(text, range(3, 24, 3)),
    )
    copies = [edits[n % 3](item) for n, item in enumerate(items)]
    benchmark = texts(spark, items).toDF("item_id", "text")

    def count_detected(n_repeats):
        docs = texts(
            spark, [f"page{n} {copy}" for n, copy in enumerate(copies * n_repeats)]
        )
        leaks = index_by_doc_id(
            contamination.with_contamination_matches(docs, benchmark), "leaks"
        )
        return sum(
            [leak["item_id"] for leak in doc_leaks] == [n % 12]
            for n, doc_leaks in leaks.items()
        )

    assert (count_detected(1), count_detected(1000)) == (12, 12_000)


@settings(database=None, deadline=None)
@given(_WORD_IDS_STRATEGY, _WORD_IDS_STRATEGY)
def test_alignment_score_never_exceeds_upper_bound(item, passage):
    assert contamination.score_upper_bound(
        np.array(item), np.array(passage)
    ) >= _reference_alignment_score(item, passage)


def test_detects_passage_shared_by_many_questions_and_documents(spark):
    # Synthetic data: one instruction, reading passages with 20, 21 and 60 questions, and copies of the passages.
    instruction = generate_prose("instruction", 25)
    passages = {size: generate_prose(("passage", size), 200) for size in (20, 21, 60)}
    item_ids = {size: list(range(100 * size, 101 * size)) for size in passages}
    items = {
        n: f"{instruction} {passages[size]} {generate_prose(n, 12)}"
        for size in passages
        for n in item_ids[size]
    }
    cases = [(instruction, [])]
    for size, passage in passages.items():
        copies = [
            *[passage] * 12,
            replace_words(passage, range(3, 200, 4)),
            " ".join(passage.split()[90:115]),
        ]
        cases += [(copy, item_ids[size]) for copy in copies]
    docs = texts(spark, [f"page{n} {text}" for n, (text, _) in enumerate(cases)])
    leaks = index_by_doc_id(
        contamination.with_contamination_matches(
            docs, texts(spark, items).toDF("item_id", "text")
        ),
        "leaks",
    )
    n_correct = sum(
        sorted(leak["item_id"] for leak in leaks[n]) == expected_ids
        for n, (_, expected_ids) in enumerate(cases)
    )
    assert n_correct == len(cases)
