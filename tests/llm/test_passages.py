"""Test content-defined chunking against a reference rolling hash, and deduplication on injected duplicate passages."""

import numpy as np

from jamcast.llm import passages, queries
from tests.llm.corpus import DOCUMENTS, index_by_doc_id, generate_prose, texts

QUERY = queries.deduplicated_passages


def _extract_chunks(*input_texts: str) -> list[set[str]]:
    encoded = [text.encode() for text in input_texts]
    chunks_per_text = [set() for _ in input_texts]
    for row, start, end, _ in zip(
        *passages.chunk_by_content(encoded, passages.MIN_BYTES)
    ):
        chunks_per_text[row].add(encoded[row][start:end].decode())
    return chunks_per_text


def test_removes_only_repeated_passages_from_edge_case_rows(result_on, odd_corpus):
    rows = result_on(odd_corpus).to_pylist()
    assert len(rows) == len(DOCUMENTS)
    deduplicated = {(row["doc_id"], row["text"]) for row in rows}
    assert {
        (1, None),
        (2, ""),
        (4, "word"),
        (7, generate_prose("twice", 100)),
        (None, generate_prose("no id", 70)),
        (9, ""),
    } <= deduplicated
    assert (8, generate_prose("one version", 60)) in deduplicated
    assert {row["doc_id"] for row in rows if row["n_removed_bytes"]} - {8} == {9, 10}


def test_empty_corpus_returns_no_rows(result_on, empty_corpus):
    assert result_on(empty_corpus).num_rows == 0


def test_gear_hashes_match_bytewise_rolling_hash():
    gear_table = [int(passages.gear_hashes(np.array([byte]))[0]) for byte in range(256)]
    data = np.random.default_rng(6).integers(256, size=200)
    state = 0
    expected = []
    for byte in data:
        expected.append(state := ((state << 2) + gear_table[byte]) % 2**32)
    assert list(passages.gear_hashes(data)) == expected


def test_chunks_are_stable_under_insertions_and_independent_of_batch():
    text = generate_prose("chunks", 2000)
    (baseline_chunks,) = _extract_chunks(text)
    _, batched_chunks, edited_chunks = _extract_chunks(
        "x" * 100, text, f"new {text[:5000]} words {text[5000:]}"
    )
    assert baseline_chunks == batched_chunks
    assert len(baseline_chunks - edited_chunks) < 15 < len(baseline_chunks) / 20


def test_texts_with_long_common_passage_share_a_chunk():
    for seed in range(300):
        passage = (
            generate_prose(seed, 80)
            .encode()[: passages.MIN_BYTES + 160]
            .decode(errors="ignore")
        )
        left_chunks, right_chunks = _extract_chunks(
            *(
                f"{generate_prose((seed, side), 30)}{passage}{generate_prose((side, seed), 30)}"
                for side in "ab"
            )
        )
        assert left_chunks & right_chunks


def test_keeps_only_first_occurrence_of_passage(spark):
    passage = generate_prose("passage", 120)
    phrase = generate_prose("phrase", 15)
    cjk_text = "".join(chr(0x4E00 + i * 7919 % 20_000) for i in range(400))
    passage_texts = {
        n: f"{generate_prose(n, 30)} {passage} {generate_prose(-n, 30)}"
        for n in range(1, 41)
    }
    phrase_texts = {
        n: f"{generate_prose(n, 30)} {phrase} {generate_prose(-n, 30)}"
        for n in range(41, 50)
    }
    edge_case_texts = {
        50: "ha " * 50_000,
        51: cjk_text,
        52: f"前{cjk_text}後",
        53: f"{generate_prose(53, 100)} " * 2,
    }
    docs = texts(spark, passage_texts | phrase_texts | edge_case_texts).repartition(4)
    deduplicated = index_by_doc_id(passages.deduplicate_passages(docs), "text")

    assert (
        deduplicated[1] == passage_texts[1]
        and deduplicated[51] == cjk_text
        and phrase_texts.items() <= deduplicated.items()
    )
    for n in range(2, 41):
        assert deduplicated[n].startswith(generate_prose(n, 28)) and deduplicated[
            n
        ].endswith(generate_prose(-n, 30)[20:])
        assert len(deduplicated[n].split()) < 60 + 30 and set(
            deduplicated[n].split()
        ) <= set(passage_texts[n].split())
    assert 0 < len(deduplicated[50]) < 500
    assert len(deduplicated[52]) < 60 and set(deduplicated[52]) <= set(
        edge_case_texts[52]
    )
    assert (
        deduplicated[53].startswith(generate_prose(53, 100))
        and len(deduplicated[53].split()) < 130
    )
