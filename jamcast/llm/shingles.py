"""Word shingle sets for each distinct text, sorted by ascending document frequency.

Counting shingles row by row would shuffle many times the size of the corpus. Instead the texts are
hash-partitioned into blocks of bounded size, and the shingles into the same number of buckets:

1. Each block pre-aggregates its shingles and emits arrays of 32-bit hash codes and counts per bucket.
2. Each bucket sums the partial counts and returns the totals greater than one to their blocks.
3. Each block sorts the shingles of its texts by those totals.

A shingle that appears in every text therefore costs one entry per block. Most shingles occur once; they
sort first and match nothing, so only their count is kept. A hash code collision within a bucket only
overestimates the frequency of both shingles, which affects the sort order but not the results.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamcast.llm.frames import materialize
from jamcast.llm.texts import content_hash, iter_text_slices, to_utf8
from jamcast.llm.words import RaggedArray, hash_words, ngrams, run_starts, count_unique
from jamcast.operators.skew import MAX_HOT_KEYS
from jamcast.parallel import pickle_module_by_value, get_shuffle_partitions

pickle_module_by_value(__name__)

BYTES_PER_BLOCK = 8 << 20
BITMAP_WORDS = 4

_COUNTS_SCHEMA = "block INT, bucket INT, codes ARRAY<INT>, counts ARRAY<INT>"
_SETS_SCHEMA = (
    "key BINARY, n_shingles BIGINT, tokens ARRAY<BIGINT>, bitmap ARRAY<BIGINT>"
)
_HALF_WORD_BITS = np.uint64(32)
# A token packs a shingle's log-scaled document frequency into 11 bits, followed by this many bits of its hash.
_HASH_BITS = 52
_STEPS_PER_DOUBLING = 48


@dataclass(frozen=True)
class ShingleSets:
    """Two DataFrames with one row per distinct text, whose content hash is the ``key``.

    ``texts`` has the minimum ``id`` and the ``count`` of the rows with that text. ``sets`` has a unique
    ``node`` id and ``n_shingles``. If enough shingles occur in other texts to reach the similarity threshold,
    it also has those as ``tokens``, sorted rarest first, and a ``bitmap`` in which each token toggles one bit.
    """

    texts: DataFrame
    sets: DataFrame


def approx_document_frequency(token: str) -> Column:
    """Estimate how many texts contain a token. The frequency is encoded in the token, so no join is needed."""
    return F.pow(2, F.shiftright(token, _HASH_BITS) / _STEPS_PER_DOUBLING)


def _hash_shingles(texts: list[bytes], n_words: int) -> RaggedArray:
    return ngrams(
        hash_words([text.lower() for text in texts]), n_words, keep_short=True
    ).distinct()


def _pack_shingle_keys(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack each shingle's bucket into the upper 32 bits of a key, and its hash code into the lower 32 bits."""
    return (
        (shingles >> _HALF_WORD_BITS) * np.uint64(n_buckets)
        >> _HALF_WORD_BITS
        << _HALF_WORD_BITS
    ) | (shingles & np.uint64(0xFFFFFFFF))


def _pack_entries(
    blocks: np.ndarray, buckets: np.ndarray, codes: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack entries into one row per (block, bucket) pair. The input must be sorted by block and bucket."""
    starts = np.flatnonzero(run_starts(blocks) | run_starts(buckets))
    array_columns = (
        RaggedArray(values.astype(np.int32), np.append(starts, len(codes))).to_arrow()
        for values in (codes, counts)
    )
    return pa.table(
        [blocks[starts], buckets[starts], *array_columns],
        ["block", "bucket", "codes", "counts"],
    )


def _flatten_column(parcels: pa.Table, name: str) -> np.ndarray:
    """Flatten a column of the packed rows to one value per entry, repeating scalar values."""
    if name in ("codes", "counts"):
        return pc.list_flatten(parcels[name]).to_numpy()
    return np.repeat(
        parcels[name].to_numpy(), pc.list_value_length(parcels["codes"]).to_numpy()
    )


def _count_block_shingles(block: pa.Table, n_words: int, n_buckets: int) -> pa.Table:
    key_arrays = [
        _pack_shingle_keys(_hash_shingles(texts, n_words).values, n_buckets)
        for _, texts in iter_text_slices(block["data"])
    ]
    shingle_keys, counts = count_unique(np.concatenate(key_arrays))
    blocks = np.full(len(counts), block["block"][0].as_py(), np.int32)
    return _pack_entries(
        blocks, (shingle_keys >> _HALF_WORD_BITS).astype(np.int32), shingle_keys, counts
    )


def _sum_bucket_counts(parcels: pa.Table) -> pa.Table:
    codes = _flatten_column(parcels, "codes")
    counts = _flatten_column(parcels, "counts")
    sort_order = np.argsort(codes)
    starts = np.flatnonzero(run_starts(codes[sort_order]))
    totals = np.empty(len(codes), np.int32)
    sums = np.add.reduceat(counts[sort_order], starts, dtype=np.int64).clip(
        max=2**31 - 1
    )
    totals[sort_order] = np.repeat(sums, np.diff(starts, append=len(codes)))
    is_shared = totals > 1
    blocks = _flatten_column(parcels, "block")
    buckets = _flatten_column(parcels, "bucket")
    return _pack_entries(
        blocks[is_shared], buckets[is_shared], codes[is_shared], totals[is_shared]
    )


def _build_bitmaps(tokens: RaggedArray) -> RaggedArray:
    n_texts = len(tokens.lengths)
    bit_indices = (tokens.values % np.uint64(64 * BITMAP_WORDS)).astype(np.int64)
    bitmap_offsets = np.repeat(np.arange(n_texts) * 64 * BITMAP_WORDS, tokens.lengths)
    toggle_counts = np.bincount(
        bitmap_offsets + bit_indices, minlength=n_texts * 64 * BITMAP_WORDS
    )
    bitmaps = RaggedArray(
        np.packbits(toggle_counts & 1).view(np.uint64),
        np.arange(n_texts + 1) * BITMAP_WORDS,
    )
    return bitmaps.where(np.repeat(tokens.lengths > 0, BITMAP_WORDS))


def _sort_block_shingles(
    block: pa.Table,
    parcels: pa.Table,
    n_words: int,
    n_buckets: int,
    threshold: Fraction,
) -> pa.Table:
    parcels = parcels.sort_by("bucket")
    shared_keys = _flatten_column(parcels, "bucket").astype(
        np.uint64
    ) << _HALF_WORD_BITS | _flatten_column(parcels, "codes").view(np.uint32)
    # Append a sentinel larger than any key so that searchsorted always returns a valid index.
    shared_keys = np.append(shared_keys, np.uint64(2**64 - 1))
    counts = np.append(_flatten_column(parcels, "counts"), 1)
    frequency_bits = (_STEPS_PER_DOUBLING * np.log2(counts)).astype(
        np.uint64
    ) << np.uint64(_HASH_BITS)

    tables = []
    for offset, texts in iter_text_slices(block["data"]):
        shingles = _hash_shingles(texts, n_words)
        shingle_keys = _pack_shingle_keys(shingles.values, n_buckets)
        positions = np.searchsorted(shared_keys, shingle_keys)
        is_shared = shared_keys[positions] == shingle_keys
        can_meet_threshold = (
            shingles.where(is_shared).lengths * threshold.denominator
            >= shingles.lengths * threshold.numerator
        )
        tokens = RaggedArray(
            frequency_bits[positions] | shingles.values >> np.uint64(64 - _HASH_BITS),
            shingles.bounds,
        )
        tokens = tokens.where(
            is_shared & np.repeat(can_meet_threshold, shingles.lengths)
        ).distinct()
        text_keys = block["key"].slice(offset, len(texts))
        columns = (
            text_keys,
            shingles.lengths,
            tokens.to_arrow(),
            _build_bitmaps(tokens).to_arrow(),
        )
        tables.append(
            pa.table(list(columns), ["key", "n_shingles", "tokens", "bitmap"])
        )
    return pa.concat_tables(tables).combine_chunks()


def build_shingle_sets(
    docs: DataFrame,
    id_column: str,
    text: str,
    n_words: int,
    threshold: Fraction,
    bytes_per_block: int = BYTES_PER_BLOCK,
) -> ShingleSets:
    """Count shingles of ``n_words`` words across all distinct texts, and sort each text's shingles by frequency."""
    keyed_docs = docs.select(
        content_hash(text).alias("key"),
        F.col(id_column).alias("id"),
        to_utf8(text).alias("data"),
    )
    n_bytes = F.max(F.length("data")).alias("n_bytes")
    texts = materialize(
        keyed_docs.groupBy("key").agg(
            F.min("id").alias("id"), F.count("*").alias("count"), n_bytes
        )
    )
    total_bytes = texts.agg(F.sum("n_bytes")).first()[0] or 0
    n_blocks = max(
        math.ceil(total_bytes / bytes_per_block),
        get_shuffle_partitions(docs.sparkSession),
    )

    # Deduplicate the largest groups of identical texts (by total bytes) before the shuffle, and the rest after it.
    hot_keys = (
        texts.where("count > 1")
        .orderBy(F.expr("count * (n_bytes + 32)").desc(), "key")
        .limit(MAX_HOT_KEYS)
    )
    blocks = (
        keyed_docs.join(
            F.broadcast(hot_keys.selectExpr("key", "id AS first_id")), "key", "left"
        )
        .where("first_id IS NULL OR id = first_id")
        .select(
            F.pmod(F.xxhash64("key"), F.lit(n_blocks)).cast("int").alias("block"),
            "key",
            "data",
        )
        .repartition("block")
        .dropDuplicates(["block", "key"])
        .groupBy("block")
    )
    shared_counts = (
        blocks.applyInArrow(
            lambda block: _count_block_shingles(block, n_words, n_blocks),
            _COUNTS_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(_sum_bucket_counts, _COUNTS_SCHEMA)
    )
    sets = blocks.cogroup(shared_counts.groupBy("block")).applyInArrow(
        lambda block, parcels: _sort_block_shingles(
            block, parcels, n_words, n_blocks, threshold
        ),
        _SETS_SCHEMA,
    )
    return ShingleSets(
        texts, materialize(sets.withColumn("node", F.monotonically_increasing_id()))
    )
