"""Test word and n-gram hashes against the unhashed words, and span operations against plain Python slicing."""

from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jamcast.llm.spans import merge_spans, replace_spans, total_length
from jamcast.llm.words import hash_words, ngrams, normalize_text
from tests.compare import assert_rows

_BYTE_FRAGMENTS = [
    b"a",
    b"b",
    b"\x00",
    b"\xff",
    b"abcdefgh",
    b" ",
    b"\t",
    b"\r",
    b"\x1f",
]
_TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(_BYTE_FRAGMENTS), max_size=14).map(b"".join), max_size=8
)


@settings(database=None, deadline=None)
@given(_TEXTS_STRATEGY, st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, n):
    expected = [
        [
            tuple(words[start : start + n])
            for start in range(max(len(words) - n + 1, bool(words)))
        ]
        for words in map(bytes.split, texts)
    ]
    hashes = ngrams(hash_words(texts), n, keep_short=True)
    assert list(hashes.lengths) == list(map(len, expected))
    assert list(hashes.distinct().lengths) == [
        len(set(text_ngrams)) for text_ngrams in expected
    ]
    all_ngrams = sum(expected, [])
    assert (
        len(set(zip(all_ngrams, hashes.values)))
        == len(set(all_ngrams))
        == len(set(hashes.values))
    )


def test_normalization_folds_case_and_strips_punctuation():
    assert normalize_text("“Straße”, ÉTÉ—ﬁn! 中文x".encode()).decode().split() == [
        "strasse",
        "été",
        "fin",
        "中",
        "文",
        "x",
    ]
    assert normalize_text(b"Broken \xff\xc3").split()[0] == b"broken"


def test_merges_and_replaces_spans_by_byte_offset(spark):
    rng = Random(1)
    text = "abcdefghijklmnopqrstuvwxyz"
    rows = []
    for _ in range(200):
        spans = [sorted(rng.sample(range(27), 2)) for _ in range(rng.randrange(4))]
        covered = {offset for start, end in spans for offset in range(start, end)}
        expected_text = "".join(
            (
                ("" if offset - 1 in covered else "#")
                if offset in covered
                else text[offset]
            )
            for offset in range(26)
        )
        rows.append(
            (
                [start for start, _ in spans],
                [end for _, end in spans],
                expected_text,
                len(covered),
            )
        )
    spans_df = spark.createDataFrame(
        [row[:2] for row in rows], "starts ARRAY<INT>, ends ARRAY<INT>"
    )
    merged = merge_spans(F.col("starts"), F.col("ends"))
    assert_rows(
        spans_df.select(
            "*", replace_spans(F.lit(text), merged, "#"), total_length(merged)
        ),
        rows,
    )
