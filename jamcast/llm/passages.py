"""Passage-level deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and chunk boundaries are placed at its local minima.
Boundaries depend only on the surrounding bytes, so a passage is split the same way regardless of its
offset or of any insertions before it. Chunks are then deduplicated by digest.

In a large corpus nearly every short phrase occurs twice. Each chunk therefore extends to the first boundary
that satisfies a minimum length, so matching digests imply a duplicate passage of at least that length.
A chunk starts at every boundary, so two copies align at their first common boundary.

Chunks are shuffled without their text, as one row of arrays per document batch and digest bucket.
Each batch marks its own duplicates before the shuffle, so a passage that appears in most documents
does not skew a single bucket.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from jamcast.llm.frames import left_join_lookup, materialize, unique_column_name
from jamcast.llm.spans import merge_spans, replace_spans
from jamcast.llm.texts import document_key, iter_text_slices, to_utf8
from jamcast.llm.words import RaggedArray, run_starts, mix64
from jamcast.operators.skew import never_broadcast
from jamcast.parallel import pickle_module_by_value, get_shuffle_partitions

pickle_module_by_value(__name__)

MIN_BYTES = 128
# The rolling hash covers the last GEAR_BYTES bytes, and every window of MINIMIZER_WINDOW bytes has a boundary.
GEAR_BYTES = 16
MINIMIZER_WINDOW = 64
# Bytes of input text per bucket, which corresponds to about a million chunks.
BYTES_PER_BUCKET = 32 << 20

_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)

# Chunk states: unique so far, first occurrence of a duplicated chunk, or a later occurrence.
_ALONE, _FIRST, _REPEAT = range(3)
_CHUNK_DTYPE = np.dtype(
    [
        ("digest", "i8"),
        ("id", "i8"),
        ("version", "i4"),
        ("start", "i4"),
        ("length", "i4"),
        ("state", "i1"),
    ]
)
_SQL_TYPES = {
    name: {1: "TINYINT", 4: "INT", 8: "BIGINT"}[_CHUNK_DTYPE[name].itemsize]
    for name in _CHUNK_DTYPE.names
}


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 32-bit rolling hash ``hash = (hash << 2) + gear[byte]`` at every byte, doubling the window each pass."""
    hashes, window_size = _GEAR_TABLE.take(data), 1
    while window_size < GEAR_BYTES:
        hashes[window_size:] += hashes[:-window_size] << np.uint32(2 * window_size)
        window_size *= 2
    return hashes


def _local_minima(hashes: np.ndarray) -> np.ndarray:
    """Return the positions whose hash is the minimum of some window of ``MINIMIZER_WINDOW`` consecutive hashes."""
    shifts = [1 << power for power in range(MINIMIZER_WINDOW.bit_length() - 1)]
    window_minima = hashes
    for shift in shifts:
        window_minima = np.minimum(window_minima[shift:], window_minima[:-shift])
    window_minima = np.pad(window_minima, MINIMIZER_WINDOW - 1)
    for shift in shifts:
        window_minima = np.maximum(window_minima[shift:], window_minima[:-shift])
    positions = np.flatnonzero(window_minima == hashes)
    # Periodic text such as "ha ha ha" ties at every period. Downsample each run of ties relative to its start.
    first_tie = np.maximum.accumulate(
        np.where(run_starts(hashes[positions]), positions, 0)
    )
    return positions[
        run_starts(first_tie + (positions - first_tie) // (MINIMIZER_WINDOW // 2))
    ]


def _snap_to_word_starts(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Move each boundary back to its word start if that is within the hash window, otherwise to its character start."""
    whitespace_positions = np.flatnonzero(data <= ord(" "))
    prev_whitespace = whitespace_positions[
        np.searchsorted(whitespace_positions, positions, "right") - 1
    ]
    in_window = positions - prev_whitespace < GEAR_BYTES
    for _ in range(3):
        positions = positions - (data[positions] >> 6 == 0b10)
    return np.where(in_window, prev_whitespace + 1, positions)


def chunk_by_content(
    texts: list[bytes], min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Chunk the texts and return each chunk's text index, start, exclusive end and digest (as two int64 values)."""
    padding = b" " * MINIMIZER_WINDOW
    joined = padding.join([b"", *texts, b""])
    data = np.frombuffer(joined, np.uint8)
    lengths = np.array([len(text) for text in texts])
    text_ends = np.cumsum(lengths + len(padding))
    text_starts = text_ends - lengths

    # Zero the hashes in the padding so that one text cannot affect another's boundaries.
    hashes = gear_hashes(data)
    hashes[np.append(0, text_ends)[:, None] + np.arange(len(padding))] = 0
    minima = _local_minima(hashes)
    boundaries = np.sort(
        np.concatenate(
            [
                _snap_to_word_starts(data, minima[hashes[minima] > 0]),
                text_starts,
                text_ends,
            ]
        )
    )
    boundaries = boundaries[run_starts(boundaries)]

    rows = np.searchsorted(text_ends, boundaries)
    fits_in_text = boundaries + min_bytes <= text_ends[rows]
    rows, starts = rows[fits_in_text], boundaries[fits_in_text]
    ends = boundaries[np.searchsorted(boundaries, starts + min_bytes)]
    # A text's last chunk may end before the text does. Add a longer chunk with the same start to cover the tail.
    has_tail = run_starts(rows[::-1])[::-1] & (ends < text_ends[rows])
    ends = np.append(ends, text_ends[rows[has_tail]])
    rows, starts = np.append(rows, rows[has_tail]), np.append(starts, starts[has_tail])

    digests = b"".join(
        [
            xxh3_128_digest(joined[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
    )
    return (
        rows,
        starts - text_starts[rows],
        ends - text_starts[rows],
        np.frombuffer(digests, np.int64).reshape(-1, 2),
    )


def _mark_duplicate_chunks(chunks: np.ndarray, buckets: np.ndarray) -> None:
    """Promote ``state`` in place for chunks whose bucket and digest match a chunk at a different location."""
    digest_order = np.argsort(chunks["digest"])
    matches_previous = ~run_starts(chunks["digest"][digest_order])
    rows = digest_order[matches_previous | np.roll(matches_previous, -1)]
    keys = np.array(
        [
            buckets[rows],
            *(chunks[name][rows] for name in ("digest", "id", "version", "start")),
        ]
    )
    sort_order = np.lexsort(keys[::-1])
    rows, key_changes = rows[sort_order], np.array(
        [run_starts(key) for key in keys[:, sort_order]]
    )

    is_first = key_changes[:2].any(axis=0)
    location_ranks = np.cumsum(key_changes.any(axis=0))
    group_ids = np.cumsum(is_first) - 1
    is_duplicate = location_ranks > location_ranks[is_first][group_ids]
    new_states = np.select(
        [is_duplicate, np.bincount(group_ids, is_duplicate)[group_ids] > 0],
        [_REPEAT, _FIRST],
        _ALONE,
    )
    chunks["state"][rows] = np.maximum(chunks["state"][rows], new_states)


def _chunk_batch(
    batch: pa.RecordBatch, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk records for a batch of documents, along with the remaining 64 bits of each digest."""
    ids, versions = (field.to_numpy() for field in batch["key"].flatten())
    chunk_arrays, digest_suffixes = [], []
    for offset, texts in iter_text_slices(batch["data"]):
        rows, starts, ends, digests = chunk_by_content(texts, min_bytes)
        rows, states = offset + rows, np.full(len(rows), _ALONE)
        columns = (
            digests[:, 0],
            ids[rows],
            versions[rows],
            starts,
            ends - starts,
            states,
        )
        chunk_arrays.append(np.rec.fromarrays(columns, _CHUNK_DTYPE))
        digest_suffixes.append(digests[:, 1])
    return np.concatenate(chunk_arrays), np.concatenate(digest_suffixes)


def _emit_bucketed_chunks(
    min_bytes: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per batch and bucket. Known duplicates need not be co-located, so they are salted across buckets."""
    for batch in filter(len, batches):
        chunks, buckets = _chunk_batch(batch, min_bytes)
        _mark_duplicate_chunks(chunks, buckets)
        buckets = (
            buckets + np.arange(len(chunks)) * (chunks["state"] == _REPEAT)
        ) % n_buckets
        sort_order = np.argsort(buckets, kind="stable")
        starts = np.flatnonzero(run_starts(buckets[sort_order]))
        array_columns = (
            RaggedArray(
                chunks[name][sort_order], np.append(starts, len(chunks))
            ).to_arrow()
            for name in _CHUNK_DTYPE.names
        )
        yield pa.record_batch(
            [buckets[sort_order[starts]], *array_columns],
            ["bucket", *_CHUNK_DTYPE.names],
        )


def _find_duplicate_chunks(bucket: pa.Table) -> pa.Table:
    chunks = np.rec.fromarrays(
        [pc.list_flatten(bucket[name]).to_numpy() for name in _CHUNK_DTYPE.names],
        _CHUNK_DTYPE,
    )
    _mark_duplicate_chunks(chunks, np.zeros(len(chunks), np.int8))
    duplicates = chunks[chunks["state"] != _ALONE]
    return pa.table({name: duplicates[name].copy() for name in _CHUNK_DTYPE.names})


def _spans_where(condition: Column) -> Column:
    spans = F.collect_list(
        F.when(condition, F.expr("struct(start, start + length AS `end`)"))
    )
    return merge_spans(spans.start, spans.end)


def with_duplicate_spans(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    min_bytes: int = MIN_BYTES,
    output: str = "repeats",
) -> DataFrame:
    """Add a struct column ``output`` with two arrays of byte spans, or null if the document has no duplicate passages.

    ``shared`` covers chunks that also occur elsewhere, in the same document or another. ``redundant``
    covers the same chunks except for the first occurrence, ordered by document id and then by offset.
    Passages shorter than ``min_bytes`` are never marked. Those of at least ``min_bytes + 160`` bytes are,
    except for a few words at either end. Spans never split a character or a word of up to 15 bytes.

    Null ids sort first, and non-integer ids are ordered by hash. Rows with the same id and text count as
    one document and are not duplicates of each other; rows with the same id but different texts are separate
    documents. Null and empty texts have no duplicate passages.
    """
    key = document_key(id_column, text)
    corpus = docs.select(key.alias("key"), to_utf8(text).alias("data"))
    total_bytes = corpus.agg(F.sum(F.length("data"))).first()[0] or 0
    n_buckets = max(
        math.ceil(total_bytes / BYTES_PER_BUCKET),
        get_shuffle_partitions(docs.sparkSession),
    )
    array_fields = ", ".join(
        f"{name} ARRAY<{sql_type}>" for name, sql_type in _SQL_TYPES.items()
    )
    duplicates_by_doc = (
        corpus.mapInArrow(
            partial(_emit_bucketed_chunks, min_bytes, n_buckets),
            f"bucket BIGINT, {array_fields}",
        )
        .groupBy("bucket")
        .applyInArrow(
            _find_duplicate_chunks, ", ".join(map(" ".join, _SQL_TYPES.items()))
        )
        .groupBy(F.struct("id", "version").alias("key"))
    )
    spans = _spans_where(F.lit(True)).alias("shared"), _spans_where(
        F.col("state") == _REPEAT
    ).alias("redundant")
    return left_join_lookup(
        docs,
        key,
        never_broadcast(
            materialize(duplicates_by_doc.agg(F.struct(*spans).alias(output)))
        ),
        sparse=True,
    )


def strip_duplicate_spans(text: str, spans_column: str) -> Column:
    """Remove the redundant spans found by :func:`with_duplicate_spans`. Texts with none, including nulls, are unchanged."""
    redundant = F.col(spans_column).redundant
    return F.when(F.size(redundant) > 0, replace_spans(text, redundant)).otherwise(
        F.col(text)
    )


def deduplicate_passages(
    docs: DataFrame, *, text: str = "text", **options: object
) -> DataFrame:
    """Keep only the first occurrence of each duplicate passage, preserving all rows and columns."""
    spans_column = unique_column_name(docs, "repeats")
    docs_with_spans = with_duplicate_spans(
        docs, text=text, output=spans_column, **options
    )
    return docs_with_spans.withColumn(
        text, strip_duplicate_spans(text, spans_column)
    ).drop(spans_column)
