"""URL-based filtering of pages for the corpus.

Explicit rules take precedence. If none matches, a multinomial naive Bayes model scores the words in
the host and path. Names such as ``bestcasinobonus`` are first segmented into their most likely words
under a unigram model, so that a word learned from one host is recognized in any other.

Both models are fitted with Spark aggregations over all pages, and their size is bounded independently
of the corpus. Scoring therefore needs no shuffle and is unaffected by host skew.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamcast.functions.columns import ColumnLike
from jamcast.llm.frames import left_join_lookup, materialize, unique_column_name
from jamcast.llm.texts import null_to_empty
from jamcast.llm.words import RaggedArray
from jamcast.parallel import pickle_module_by_value

pickle_module_by_value(__name__)

# Seed words for gambling, adult, pharmacy, advertising and spam sites. The model learns related words from these.
FLAGGED_WORDS = tuple(
    "casino poker bets betting gambling jackpot adult porn xxx escort pills viagra ads adserver spam warez".split()
)
# Minimum relative frequency of a vocabulary word, which caps the vocabulary at one million words.
MIN_WORD_SHARE = 1e-6
MAX_WORD_LENGTH = 24
# Number of feature hashing buckets. The model stores one weight per bucket.
N_HASH_FEATURES = 1 << 20

# An out-of-vocabulary word is less likely than any known word, by a further factor of ten per letter.
_UNKNOWN_COST = -math.log(MIN_WORD_SHARE)
_LETTER_COST = math.log(10)
_FLAGGED_COST = -math.log(1e-4)
_NAME_PATTERN = re.compile(r"[^\W\d_]+")
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """A rule that applies ``verdict`` to a host and its subdomains, for all paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


def extract_host(url: ColumnLike) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``, or an empty string."""
    return F.translate(
        F.regexp_extract(null_to_empty(url), "://([^/?#]*)", 1), _UPPER, _UPPER.lower()
    )


def extract_path(url: ColumnLike) -> Column:
    """Return the path up to ``?`` or ``#``, or an empty string if the URL is null or has no ``://``."""
    return F.regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


def learn_word_costs(
    docs: DataFrame,
    text: ColumnLike = "text",
    extra_words: Sequence[str] = FLAGGED_WORDS,
) -> Broadcast:
    """Fit and broadcast a unigram model of negative log word probabilities. ``extra_words`` are always included."""
    words = docs.select(
        F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)).alias(
            "word"
        )
    )
    counts = materialize(words.groupBy("word").count())
    frequency = F.col("count") / (counts.agg(F.sum("count")).first()[0] or 1)
    vocabulary = counts.where(
        (frequency >= MIN_WORD_SHARE) & (F.length("word") <= MAX_WORD_LENGTH)
    )
    costs = dict(
        zip(
            *vocabulary.select("word", -F.log(frequency)).toArrow().to_pydict().values()
        )
    )
    costs.update(
        {word: min(_FLAGGED_COST, costs.get(word, math.inf)) for word in extra_words}
    )
    return docs.sparkSession.sparkContext.broadcast(costs)


def segment(name: str, costs: dict[str, float]) -> list[str]:
    """Split a name into the minimum-cost sequence of words using the Viterbi algorithm."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(
            min(
                (
                    best[start][0]
                    + costs.get(
                        name[start:end], _UNKNOWN_COST + _LETTER_COST * (end - start)
                    ),
                    start,
                )
                for start in range(max(0, end - MAX_WORD_LENGTH), end)
            )
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def url_words(part: Column, costs: Broadcast) -> Column:
    """Tokenize a host or path into words. Percent-encoding is decoded, and digits and symbols act as delimiters."""

    def split(parts: pa.Array) -> pa.Array:
        names = [
            _NAME_PATTERN.findall(unquote(text).lower()) for text in parts.to_pylist()
        ]
        words_by_name = {
            name: segment(name, costs.value) for name in set().union(*names)
        }
        return pa.array(
            [[word for name in row for word in words_by_name[name]] for row in names],
            pa.list_(pa.string()),
        )

    return F.arrow_udf(split, "ARRAY<STRING>")(F.make_valid_utf8(part))


def _hash_url_features(url: ColumnLike, costs: Broadcast) -> Column:
    words = url_words(F.concat(extract_host(url), extract_path(url)), costs)
    return F.transform(
        words, lambda word: F.pmod(F.xxhash64(word), F.lit(N_HASH_FEATURES))
    )


@dataclass(frozen=True)
class UrlModel:
    """Naive Bayes classifier for unwanted URLs: unigram costs, per-feature log-odds weights and the prior log odds."""

    costs: Broadcast
    weights: Broadcast
    prior: float

    def log_odds(self, url: ColumnLike = "url") -> Column:
        """Return the log odds, positive if the page is likely unwanted. Words unseen in training contribute nothing."""
        weights = self.weights

        def sum_weights(feature_ids: pa.Array) -> pa.Array:
            features = RaggedArray.from_arrow(feature_ids)
            row_indices = np.repeat(np.arange(len(feature_ids)), features.lengths)
            return pa.array(
                np.bincount(
                    row_indices, weights.value[features.values], len(feature_ids)
                ),
                pa.float64(),
            )

        return self.prior + F.arrow_udf(sum_weights, "DOUBLE")(
            _hash_url_features(url, self.costs)
        )


def has_flagged_host(
    url: ColumnLike, costs: Broadcast, flagged_words: Sequence[str] = FLAGGED_WORDS
) -> Column:
    """Return whether the host contains a flagged word. Serves as a weak training label when no other is available."""
    return F.arrays_overlap(
        url_words(extract_host(url), costs), F.lit(list(flagged_words))
    )


def train_url_model(
    pages: DataFrame,
    is_unwanted: Column,
    costs: Broadcast,
    *,
    url: str = "url",
    smoothing: float = 0.5,
) -> UrlModel:
    """Fit a naive Bayes model on all pages whose ``is_unwanted`` label is not null.

    Each host is one training example, made up of the distinct words in its name and paths, so hosts
    have equal weight regardless of page count. If only one class is present, the model always
    predicts that class. With no labelled pages, it allows everything.
    """
    # Append a sentinel feature to every example, so that its count is the number of examples.
    feature_ids = F.explode(
        F.array_append(
            _hash_url_features(url, costs), F.lit(N_HASH_FEATURES).cast("long")
        )
    )
    host_features = pages.select(
        extract_host(url).alias("host"),
        is_unwanted.alias("unwanted"),
        feature_ids.alias("slot"),
    ).distinct()
    table = (
        host_features.groupBy("slot")
        .agg(F.count_if("unwanted"), F.count_if(~F.col("unwanted")))
        .toArrow()
    )
    counts = np.zeros((2, N_HASH_FEATURES + 1))
    counts[:, table[0].to_numpy()] = table[1].to_numpy(), table[2].to_numpy()
    (n_unwanted, n_wanted), counts = (
        counts[:, N_HASH_FEATURES],
        counts[:, :N_HASH_FEATURES],
    )

    weights = np.zeros(N_HASH_FEATURES)
    totals = counts.sum(axis=1, keepdims=True)
    if totals.all():
        # Adding the same pseudocount to both classes would bias every rare word towards the minority class.
        log_likelihoods = np.log(counts / totals + smoothing / totals.sum())
        weights = log_likelihoods[0] - log_likelihoods[1]
    prior = math.log((n_unwanted + smoothing) / (n_wanted + smoothing))
    return UrlModel(
        costs,
        pages.sparkSession.sparkContext.broadcast(weights.astype(np.float32)),
        prior,
    )


def _with_longest_matching_rule(
    pages: DataFrame, rules: Sequence[Rule], url: str, output: str
) -> DataFrame:
    """Add a struct column ``output`` with the ``verdict`` and ``name`` of the longest matching rule, or null.

    Rules are looked up by host suffix, with one broadcast join per distinct number of domain labels,
    so the cost per page does not grow with the size of the blocklist.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict is 'allow' or 'block'")
    columns = {
        field: pa.array([getattr(rule, field) for rule in rules], pa.string())
        for field in Rule._fields
    }
    rule_struct = F.expr(
        "struct(length(host || path) AS length, verdict, host || path AS name, path)"
    )
    matches_column = unique_column_name(pages, f"{output}_found")
    rules_by_host = pages.sparkSession.createDataFrame(pa.table(columns)).groupBy(
        F.col("host").alias("key")
    )
    rule_lookup = F.broadcast(
        rules_by_host.agg(F.collect_list(rule_struct).alias(matches_column))
    )

    pages = pages.withColumn(output, F.lit(None))
    for n_labels in sorted({rule.host.count(".") + 1 for rule in rules} or {1}):
        pages = left_join_lookup(
            pages, F.substring_index(extract_host(url), ".", -n_labels), rule_lookup
        )
        longest_match = F.array_max(
            F.filter(
                matches_column, lambda rule: F.startswith(extract_path(url), rule.path)
            )
        )
        pages = pages.withColumn(output, F.greatest(output, longest_match)).drop(
            matches_column
        )
    return pages


def with_verdict(
    pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = (), *, url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` (or null), the ``verdict`` and the model's ``log_odds``.

    The verdict is ``allow`` or ``block``. The longest matching rule decides, with ties going to ``block``;
    if no rule matches, the model decides. A URL that is null or has no ``://`` gets an empty host and path
    and is scored by the prior alone. Each row is classified independently.
    """
    rule_column = unique_column_name(pages, "longest")
    log_odds = model.log_odds(url)
    new_columns = {
        "host": extract_host(url),
        "path": extract_path(url),
        "rule": F.col(rule_column)["name"],
        "verdict": F.coalesce(
            F.col(rule_column).verdict, F.when(log_odds > 0, "block").otherwise("allow")
        ),
        "log_odds": log_odds,
    }
    return (
        _with_longest_matching_rule(pages, rules, url, rule_column)
        .withColumns(new_columns)
        .drop(rule_column)
    )
