"""Test the lexicon against hand-computed counts, and fingerprint similarity against exact Jaccard similarity."""

import math

import numpy as np
import pytest

from jamcast.llm import fingerprints, queries
from jamcast.llm.__main__ import main
from jamcast.llm.words import hash_normalized_words
from jamcast.sources.files import read_output
from tests.compare import assert_rows, to_sorted_rows
from tests.llm.corpus import DOCUMENTS, index_by_doc_id, texts


def _make_term_text(start: int, stop: int) -> str:
    return " ".join(f"term{i}" for i in range(start, stop))


def test_only_terms_within_idf_range_are_used(spark):
    shared_text = "alpha beta gamma delta epsilon"
    docs = texts(
        spark,
        [
            f"the {shared_text} typo",
            f"The, {shared_text.upper()} {shared_text}!",
            "the end",
            "the start",
            *["the"] * 16,
        ],
    )
    lexicon = fingerprints.build_lexicon(docs)
    assert_rows(
        lexicon.terms,
        [
            (int(term), 2)
            for term in hash_normalized_words([shared_text.encode()]).values.view(
                np.int64
            )
        ],
    )
    fingerprint_by_id = index_by_doc_id(
        fingerprints.with_fingerprint(docs, lexicon), "fingerprint"
    )
    assert fingerprint_by_id[0] == fingerprint_by_id[1]
    assert len({fingerprint_by_id[doc_id][0] for doc_id in (0, 2, 3, 4)}) == 4
    assert fingerprints.build_lexicon(docs, max_idf=math.log(9)).terms.isEmpty()


def test_fingerprints_estimate_jaccard_similarity(spark):
    jaccard_by_shift = {0: 1.0, 10: 190 / 210, 66: 134 / 266, 200: 0.0}
    starts = range(0, 8000, 200)
    cases = [
        (
            shift,
            _make_term_text(start, start + 200),
            _make_term_text(start + shift, start + shift + 200),
        )
        for shift in jaccard_by_shift
        for start in starts
    ]
    pairs_df = spark.createDataFrame(cases, "shift INT, text STRING, other STRING")
    lexicon = fingerprints.build_lexicon(
        texts(spark, [_make_term_text(0, 8400)] * 2), min_idf=0
    )
    fingerprinted_df = fingerprints.with_fingerprint(pairs_df, lexicon)
    fingerprinted_df = fingerprints.with_fingerprint(
        fingerprinted_df, lexicon, text="other", output="other"
    )
    estimates = fingerprinted_df.select(
        "shift", fingerprints.likeness("fingerprint", "other").alias("likeness")
    ).toPandas()
    assert estimates.groupby("shift").likeness.mean().to_dict() == pytest.approx(
        jaccard_by_shift, abs=0.08
    )


def test_broadcast_and_joined_lexicons_agree_on_edge_cases(spark, odd_corpus):
    docs = queries.read_table(spark, odd_corpus, "documents")
    lexicon = fingerprints.build_lexicon(docs)
    broadcast_df = fingerprints.with_fingerprint(docs, lexicon)
    joined_df = fingerprints.with_fingerprint(
        docs, fingerprints.build_lexicon(docs, max_broadcast_terms=0)
    )
    assert (
        sorted(broadcast_df.columns)
        == sorted(joined_df.columns)
        == sorted(docs.columns)
    )
    rows = to_sorted_rows(
        broadcast_df.select(
            "doc_id", "text", fingerprints.format_fingerprint("fingerprint")
        )
    )
    assert_rows(
        joined_df.select(
            "doc_id", "text", fingerprints.format_fingerprint("fingerprint")
        ),
        rows,
    )
    assert len(rows) == len(DOCUMENTS)
    assert len({row[1:] for row in rows}) == len({row[1] for row in rows})
    assert {row[2] for row in rows if not (row[1] or "").strip()} == {
        ":".join("0" * fingerprints.N_SUBSETS)
    }


def test_fingerprinting_works_with_empty_lexicon(spark, empty_corpus):
    docs = queries.read_table(spark, empty_corpus, "documents")
    lexicon = fingerprints.build_lexicon(docs)
    assert fingerprints.with_fingerprint(docs, lexicon).isEmpty()
    fingerprint_by_id = index_by_doc_id(
        fingerprints.with_fingerprint(texts(spark, ["a b", "b a", "c"]), lexicon),
        "fingerprint",
    )
    assert fingerprint_by_id[0] == fingerprint_by_id[1] != fingerprint_by_id[2]


def test_cli_writes_fingerprint_for_every_row(spark, odd_corpus, tmp_path):
    main(["document_fingerprints", "--data", odd_corpus, "--output", str(tmp_path)])
    output_df = read_output(spark, str(tmp_path))
    assert output_df.where(
        f"size(fingerprint) = {fingerprints.N_SUBSETS}"
    ).count() == len(DOCUMENTS)
