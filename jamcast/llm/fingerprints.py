"""I-Match fingerprints with lexicon randomization.

Very common terms do not distinguish documents, and very rare ones are mostly noise. The lexicon
contains the mid-frequency terms, and a document's signature is a hash of its sorted distinct lexicon
terms. Because changing a single term changes that signature, additional signatures are computed over
random subsets of the lexicon. The subsets get progressively smaller, so some signatures are unchanged
even by a large edit to a long text, and the number of matching signatures estimates similarity.

See Kołcz, Chowdhury and Alspector, "Improved robustness of signature-based near-replica detection
via lexicon randomization", 2004.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from jamcast.functions.columns import ColumnLike, as_column
from jamcast.llm.frames import left_join_lookup, materialize
from jamcast.llm.texts import content_hash, make_slice_udf, iter_text_slices, to_utf8
from jamcast.llm.words import RaggedArray, hash_normalized_words, mix64, count_unique
from jamcast.operators.skew import (
    find_hot_keys_from_counts,
    never_broadcast,
    salted_join,
)
from jamcast.parallel import pickle_module_by_value

pickle_module_by_value(__name__)

N_SUBSETS = 64
# Subset 0 is the full lexicon; subset k is a random sample with fraction SHRINK ** k.
SHRINK = 0.85
# Texts with fewer lexicon terms fall back to hashing all their terms, so that unrelated short texts do not collide.
MIN_TERMS = 5
MAX_BROADCAST_TERMS = 4_000_000


@dataclass(frozen=True)
class Lexicon:
    """Term hashes (``term``) and document frequencies (``count``), plus a sorted broadcast copy if small enough."""

    terms: DataFrame
    copy: Broadcast | None


def _extract_distinct_terms(texts: list[bytes]) -> RaggedArray:
    """Return each text's distinct term hashes, sorted as signed integers to match Spark's ordering."""
    words = hash_normalized_words(texts)
    return RaggedArray(words.values.view(np.int64), words.bounds).distinct()


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        terms, counts = count_unique(
            np.concatenate(
                [
                    _extract_distinct_terms(texts).values
                    for _, texts in iter_text_slices(batch[0])
                ]
            )
        )
        yield pa.record_batch({"term": terms, "count": counts})


def build_lexicon(
    docs: DataFrame,
    *,
    text: str = "text",
    min_idf: float = math.log(5),
    max_idf: float = math.log(20_000),
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> Lexicon:
    """Build a lexicon of terms that occur in multiple documents and whose IDF, ln(N / document frequency), is in range.

    Terms are words normalized for case and punctuation, and every row counts as a document. By default a term is
    kept if it occurs in between 1 in 20,000 and 1 in 5 documents, so the lexicon does not grow with the corpus.
    Lexicons of up to ``max_broadcast_terms`` are broadcast; larger ones are joined, with identical results.
    """
    n_docs = docs.count()
    terms = materialize(
        docs.select(to_utf8(text))
        .mapInArrow(_count_document_frequencies, "term BIGINT, count BIGINT")
        .groupBy("term")
        .agg(F.sum("count").alias("count"))
        .where(
            (F.col("count") > 1)
            & F.log(n_docs / F.col("count")).between(min_idf, max_idf)
        )
    )
    if terms.count() > max_broadcast_terms:
        return Lexicon(terms, None)
    sorted_terms = np.sort(terms.select("term").toArrow()["term"].to_numpy())
    return Lexicon(terms, docs.sparkSession.sparkContext.broadcast(sorted_terms))


def _compute_signatures(terms: RaggedArray) -> pa.Array:
    """Hash each text's sorted terms within each subset, using 0 where the text has no terms in the subset."""
    subsets = np.arange(N_SUBSETS)
    multipliers = mix64(subsets.astype(np.uint64) + np.uint64(1)) | np.uint64(1)
    thresholds = np.array(
        [int(SHRINK**subset * 2**64) - 1 for subset in range(N_SUBSETS)], np.uint64
    )
    is_member = (
        multipliers[:, None] * terms.values.view(np.uint64) <= thresholds[:, None]
    )

    signatures = np.zeros((len(terms.lengths), N_SUBSETS), np.uint64)
    for subset in subsets:
        signatures[:, subset] = [
            xxh3_64_intdigest(members) if len(members) else 0
            for members in terms.where(is_member[subset])
        ]
    return pa.FixedSizeListArray.from_arrays(
        signatures.view(np.int64).ravel(), N_SUBSETS
    ).cast(pa.list_(pa.int64()))


def _fingerprint_texts(texts: list[bytes], lexicon: np.ndarray) -> pa.Array:
    terms = _extract_distinct_terms(texts)
    in_lexicon = np.zeros(len(terms.values), bool)
    if len(lexicon):
        in_lexicon = (
            lexicon.take(np.searchsorted(lexicon, terms.values), mode="clip")
            == terms.values
        )
    use_all_terms = terms.where(in_lexicon).lengths < MIN_TERMS
    return _compute_signatures(
        terms.where(in_lexicon | np.repeat(use_all_terms, terms.lengths))
    )


def _fingerprint_term_lists(terms: pa.Array) -> pa.Array:
    return _compute_signatures(RaggedArray.from_arrow(terms))


def _fingerprint_by_join(
    docs: DataFrame, lexicon: DataFrame, text: str, output: str
) -> DataFrame:
    """Fingerprint each distinct text by joining with the lexicon; ``key`` holds the text's content hash."""
    terms_udf = make_slice_udf(
        lambda texts: _extract_distinct_terms(texts).to_arrow(), "ARRAY<BIGINT>"
    )
    deduped = docs.select(
        content_hash(text).alias("key"), F.col(text).alias("text")
    ).dropDuplicates(["key"])
    terms = deduped.select("key", F.explode_outer(terms_udf("text")).alias("term"))
    term_lists = (
        salted_join(
            terms,
            lexicon,
            ["term"],
            "left",
            spread_by="key",
            hot=find_hot_keys_from_counts(lexicon),
        )
        .groupBy("key")
        .agg(
            F.collect_list("term").alias("all"),
            F.expr("collect_list(term) FILTER (WHERE count > 0) AS listed"),
        )
    )
    terms_to_hash = F.expr(f"sort_array(if(size(listed) < {MIN_TERMS}, `all`, listed))")
    return term_lists.select(
        "key",
        F.arrow_udf(_fingerprint_term_lists, "ARRAY<BIGINT>")(terms_to_hash).alias(
            output
        ),
    )


def with_fingerprint(
    docs: DataFrame,
    lexicon: Lexicon,
    *,
    text: str = "text",
    output: str = "fingerprint",
) -> DataFrame:
    """Add ``output``: an array with one signature per subset, or 0 where the text has no terms in that subset.

    The fingerprint depends only on the text, so identical texts and duplicate rows get the same one.
    Null texts and texts without words get an all-zero fingerprint.
    """
    if lexicon.copy is None:
        return left_join_lookup(
            docs,
            content_hash(text),
            never_broadcast(_fingerprint_by_join(docs, lexicon.terms, text, output)),
        )
    broadcast_terms = lexicon.copy
    return docs.withColumn(
        output,
        make_slice_udf(
            lambda texts: _fingerprint_texts(texts, broadcast_terms.value),
            "ARRAY<BIGINT>",
        )(text),
    )


def likeness(fingerprint: ColumnLike, other: ColumnLike) -> Column:
    """Estimate the Jaccard similarity of two texts' lexicon terms; exactly 1 if the term sets are identical.

    Signatures stop differing once a subset is too small to contain a term unique to one text, and become
    empty once it is too small to contain any of their terms. The signatures in between match, and each
    represents one factor of ``SHRINK`` in the size ratio of the symmetric difference to the union.
    """
    fingerprint = as_column(fingerprint)
    other = as_column(other)
    matches = F.zip_with(
        fingerprint, other, lambda left, right: (left != 0) & (left == right)
    )
    n_matches = F.size(F.array_remove(matches, False))
    return F.when(fingerprint[0] == other[0], 1.0).otherwise(
        1 - F.pow(F.lit(SHRINK), n_matches)
    )


def format_fingerprint(fingerprint: ColumnLike) -> Column:
    """Format a fingerprint as colon-separated hexadecimal signatures."""
    return F.lower(
        F.array_join(F.transform(fingerprint, lambda signature: F.hex(signature)), ":")
    )
