"""Test token counts against the SentencePiece library."""

import os
from random import Random

import pyarrow.parquet as pq
import pytest
import sentencepiece

from jamcast.llm import queries, tokens
from tests.compare import assert_rows
from tests.llm.corpus import index_by_doc_id, texts

QUERY = queries.token_counts

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


@pytest.fixture(scope="module")
def count():
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return lambda text: len(tokenizer.encode(text or ""))


def _reference_token_counts(data_dir, count_tokens):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    rows = (
        (doc["doc_id"], len((doc["text"] or "").encode()), count_tokens(doc["text"]))
        for doc in docs
    )
    return [(*row, row[2] > 4096) for row in rows]


def test_edge_case_counts_match_sentencepiece(result_on, odd_corpus, count):
    assert_rows(result_on(odd_corpus), _reference_token_counts(odd_corpus, count))


def test_sample_corpus_counts_match_sentencepiece(result_on, sample_dir, count):
    assert_rows(result_on(sample_dir), _reference_token_counts(sample_dir, count))


def test_empty_corpus_returns_no_rows(result_on, empty_corpus):
    assert result_on(empty_corpus).num_rows == 0


def test_random_unicode_whitespace_and_punctuation_match_sentencepiece(spark, count):
    rng = Random(3)
    fragments = [
        *" " * 6,
        " " * 17,
        *"▁\t\n\r\x00.,;)(}-_=*aetß1é́яж中😀\U0010ffff",
        "the",
        "ing",
        "<s>",
        "<0x41>",
    ]
    samples = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)
    ]
    samples += [" " * n for n in range(70)] + ["a" * 100_000, "=" * 1001, "中" * 5000]
    token_counts = index_by_doc_id(
        tokens.with_token_count(texts(spark, samples), queries.TOKENIZER), "n_tokens"
    )
    assert token_counts == dict(enumerate(map(count, samples)))


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert tokens.count_merges("abcd", {"bc": 1, "ab": 2, "cd": 3}) == 1
    assert tokens.count_merges("abcd", {"bc": 1, "ab": 1, "cd": 3, "abcd": 9}) == 3
