"""Detect benchmark contamination in training documents, including edited or reworded benchmark items.

Aligning every document with every item is too expensive, so candidate pairs are first generated by
joining on *seeds*: the items' word trigrams. The Smith-Waterman algorithm then finds the best local
alignment around the seed hits, allowing for word substitutions, deletions and insertions. Seeds are
not filtered by document frequency, so a document's result is independent of the rest of the corpus.

Neither the benchmark nor the corpus has to fit in memory. Tasks hold only Bloom filters of bounded
size, which prune nearly all corpus trigrams and texts before the joins.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jamcast.llm.bloom import broadcast_bloom_filter, might_contain
from jamcast.llm.frames import left_join_lookup, materialize, unique_column_name
from jamcast.llm.texts import (
    DOCUMENT_KEY,
    document_key,
    make_row_udf,
    make_slice_udf,
    iter_text_slices,
    to_utf8,
)
from jamcast.llm.words import RaggedArray, ngrams, hash_normalized_words
from jamcast.operators.skew import never_broadcast, salted_join
from jamcast.parallel import pickle_module_by_value

pickle_module_by_value(__name__)

SEED_WORDS = 3
# Text shared by more than TEMPLATE_ITEMS items is a template (e.g. "which of the following") only if it is shorter than
# both TEMPLATE_WORDS words and TEMPLATE_SHARE of the item. Longer shared text, such as a reading passage, is content.
TEMPLATE_ITEMS = 20
TEMPLATE_WORDS, TEMPLATE_SHARE = 40, 0.8

# Alignment scoring: the reward per matching word, and the penalty per substitution, deletion or insertion.
MATCH, PENALTY = 2, 1
MIN_SHARE, MIN_WORDS, ENOUGH_WORDS = 0.4, 8, 20

_ALIGNMENTS_SCHEMA = "ARRAY<STRUCT<words: DOUBLE, start: INT, end: INT>>"


def _hash_ngrams(texts: list[bytes]) -> RaggedArray:
    ngram_hashes = ngrams(hash_normalized_words(texts), SEED_WORDS)
    return RaggedArray(ngram_hashes.values.view(np.int64), ngram_hashes.bounds)


def _find_hits(
    bloom: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        hit_batches = []
        for row_offset, texts in iter_text_slices(batch["data"]):
            hashes = _hash_ngrams(texts)
            hits = np.flatnonzero(might_contain(hashes.values, bloom.value))
            rows = np.searchsorted(hashes.bounds, hits, "right") - 1
            columns = [
                batch["key"].take(row_offset + rows),
                hashes.values[hits],
                np.int32(hits - hashes.bounds[rows]),
            ]
            hit_batches.append(pa.record_batch(columns, ["key", "gram", "place"]))
        yield pa.concat_batches(hit_batches)


def _deduplicate_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Deduplicate items by ``words``, keeping their trigrams and lowest ``item_id``; add surrogate key ``item``."""
    words = make_slice_udf(
        lambda texts: hash_normalized_words(texts).to_arrow(), "ARRAY<BIGINT>"
    )("text")
    trigrams = make_slice_udf(
        lambda texts: _hash_ngrams(texts).to_arrow(), "ARRAY<BIGINT>"
    )("text")
    deduped = benchmark.groupBy(words.alias("words"), trigrams.alias("grams")).agg(
        F.min("item_id").alias("item_id")
    )
    return materialize(
        deduped.withColumn("item", F.monotonically_increasing_id())
    ).where("size(grams) > 0")


def _select_seed_ngrams(items: DataFrame) -> DataFrame:
    """Return one row per ``item`` and seed ``gram``, with the ``min_hits`` required to attempt an alignment.

    One hit is enough unless the item has a template, where one coincidental word after it would complete a seed.
    """
    item_ngrams = items.select(
        "item", F.size("words").alias("n_words"), F.explode("grams").alias("gram")
    )
    ngram_counts = (
        item_ngrams.distinct().groupBy("gram").agg(F.count("*").alias("n_items"))
    )
    item_window = Window.partitionBy("item")
    # Count only n-grams shared by at least as many items, so an instruction before a passage still counts as short.
    shared_words = (
        F.count("*").over(item_window.orderBy(F.desc("n_items"))) + SEED_WORDS - 1
    )
    is_short = (shared_words < TEMPLATE_WORDS) & (
        shared_words < TEMPLATE_SHARE * F.col("n_words")
    )
    is_template = (F.col("n_items") > TEMPLATE_ITEMS) & is_short
    n_seeds = F.count_if(~F.col("is_template")).over(item_window)
    return materialize(
        salted_join(item_ngrams, ngram_counts, ["gram"], spread_by="item")
        .withColumn("is_template", is_template)
        .withColumn(
            "min_hits",
            F.when(
                F.bool_or("is_template").over(item_window) & (n_seeds > 1), 2
            ).otherwise(1),
        )
        .where("NOT is_template")
        .select("gram", "item", "min_hits")
        .distinct()
    )


def _find_candidates(items: DataFrame, corpus: DataFrame, output: str) -> DataFrame:
    """Return the items with enough seed hits for each document ``key``, with the hit positions in ``places``."""
    seeds = _select_seed_ngrams(items)
    find_hits = partial(_find_hits, broadcast_bloom_filter(seeds, "gram"))
    hits = materialize(
        corpus.mapInArrow(find_hits, f"key {DOCUMENT_KEY}, gram BIGINT, place INT")
    )
    candidate_pairs = materialize(
        salted_join(hits, seeds, ["gram"], spread_by="key")
        .groupBy("key", "item", "min_hits")
        .agg(F.sort_array(F.collect_set("place")).alias("places"))
        .where("size(places) >= min_hits")
    )
    return materialize(
        salted_join(candidate_pairs, items.drop("grams"), ["item"], spread_by="key")
        .groupBy("key")
        .agg(
            F.collect_list(F.struct("item_id", "words", "needed", "places")).alias(
                output
            )
        )
    )


def _find_best_alignment_end(
    item: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    """Return the best Smith-Waterman score and its exclusive end offsets in the item and the passage."""
    gap_costs = PENALTY * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        row[1:] = (
            np.maximum(row[:-1] + (MATCH + PENALTY) * (passage == word), row[1:])
            - PENALTY
        )
        # Offsetting by the gap costs reduces the within-row recurrence to a running maximum.
        row = np.maximum.accumulate(np.maximum(row, 0) + gap_costs) - gap_costs
        if row[end := row.argmax()] > best[0]:
            best = int(row[end]), item_end, int(end)
    return best


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score, and its start and exclusive end offsets in the passage."""
    score, item_end, end = _find_best_alignment_end(item, passage)
    return (
        score,
        end - _find_best_alignment_end(item[:item_end][::-1], passage[:end][::-1])[2],
        end,
    )


def score_upper_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """Bound the alignment score by the passage's best span, counting any word that occurs in the item as a match."""
    sorted_words = np.sort(item)
    in_item = sorted_words.searchsorted(passage, "right") > sorted_words.searchsorted(
        passage
    )
    prefix_sums = np.append(0, np.where(in_item, MATCH, -PENALTY).cumsum())
    return int((prefix_sums - np.minimum.accumulate(prefix_sums)).max())


def _align_candidates(
    text: bytes | None, candidates: list[dict] | None
) -> list[tuple[float, int, int]] | None:
    """Return each candidate's best alignment near its seed hits, skipping passages that cannot reach its threshold."""
    if not candidates:
        return None
    words = hash_normalized_words([text]).values.view(np.int64)
    alignments = []
    for candidate in candidates:
        item = np.array(candidate["words"])
        positions = np.array(candidate["places"])
        best = (0.0, 0, 0)
        # Beyond this many words, gap penalties would cancel out the maximum match score.
        max_span = len(item) * (MATCH + PENALTY) // PENALTY
        for cluster in np.split(
            positions, np.flatnonzero(np.diff(positions) > 2 * max_span) + 1
        ):
            offset = max(0, cluster[0] - max_span)
            passage = words[offset : cluster[-1] + max_span]
            if score_upper_bound(item, passage) < MATCH * candidate["needed"]:
                continue
            score, start, end = align(item, passage)
            if score / MATCH > best[0]:
                best = score / MATCH, offset + start, offset + end
        alignments.append(best)
    return alignments


def with_contamination_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    min_share: float = MIN_SHARE,
    min_words: int = MIN_WORDS,
    enough_words: int = ENOUGH_WORDS,
    output: str = "leaks",
) -> DataFrame:
    """Add ``output``: the ``benchmark`` items (``item_id``, ``text``) found in each document, highest score first.

    Matching ignores case and punctuation. An alignment scores one per matching word, minus one half per
    substitution, deletion or insertion. It is reported if that score reaches both ``min_share`` of the item
    length and ``min_words``, or ``enough_words``, or the full item length. Each match has the ``item_id``, a
    ``score`` normalized by item length, and zero-based word offsets ``start`` and ``end`` (exclusive).

    Null or empty documents have no matches. IDs may be null or duplicated: each row is evaluated on its own
    text. Items with identical words are deduplicated, keeping the lowest ID. Null items, items shorter
    than three words, and copies that preserve no three consecutive words are never detected.
    """
    key = document_key(id_column, text)
    corpus = docs.select(key.alias("key"), to_utf8(text).alias("data"))
    threshold = F.least(
        F.size("words"),
        F.lit(enough_words),
        F.greatest(F.lit(min_words), min_share * F.size("words")),
    )
    items = _deduplicate_benchmark_items(benchmark).withColumn("needed", threshold)
    joined = left_join_lookup(
        docs, key, never_broadcast(_find_candidates(items, corpus, output)), sparse=True
    )
    candidates = F.col(output)
    alignments = make_row_udf(_align_candidates, _ALIGNMENTS_SCHEMA)(
        F.when(candidates.isNotNull(), to_utf8(text)), candidates
    )

    def build_match(candidate: Column, alignment: Column) -> Column:
        score = alignment.words / F.size(candidate.words)
        fields = {
            "score": score,
            "item_id": candidate.item_id,
            "start": alignment.start,
            "end": alignment.end,
        }
        match_struct = F.struct(*(value.alias(name) for name, value in fields.items()))
        return F.when(alignment.words >= candidate.needed, match_struct)

    matches = F.sort_array(
        F.array_compact(F.zip_with(candidates, alignments, build_match)), asc=False
    )
    return joined.withColumn(output, F.coalesce(matches, F.array()))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: object
) -> DataFrame:
    """Return the documents for which :func:`with_contamination_matches` finds no matches."""
    matches_col = unique_column_name(docs, "leaks")
    return (
        with_contamination_matches(docs, benchmark, output=matches_col, **options)
        .where(F.size(matches_col) == 0)
        .drop(matches_col)
    )
