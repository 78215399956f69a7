"""A byte-level quality classifier that is language-agnostic and needs no tokenizer.

The model is trained on a bounded sample of labelled documents. Its few thousand weights are serialized
with the tasks, which score each full text map-side, without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamcast.functions.columns import ColumnLike
from jamcast.llm.byte_network import (
    Network,
    chunk_texts,
    fit,
    build_lookup_tables,
    predict_probabilities,
)
from jamcast.llm.texts import make_slice_udf, to_utf8
from jamcast.parallel import pickle_module_by_value

pickle_module_by_value(__name__)

MIN_SCORE = 0.7


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier. If ``network`` is None, every text gets the score ``constant``."""

    network: Network | None
    constant: float = 1.0

    def score(self, text: ColumnLike = "text") -> Column:
        """Return the probability that a text is high quality. Null is scored as empty text (one chunk of padding)."""
        if self.network is None:
            return F.lit(self.constant)
        network = self.network
        tables = build_lookup_tables(self.network)
        return make_slice_udf(
            lambda texts: predict_probabilities(network, tables, texts), "DOUBLE"
        )(text)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = 4096,
    steps: int = 200,
    seed: int = 1,
) -> QualityModel:
    """Train a classifier to predict whether ``label`` is 1. The text is the only feature; the id is just the join key.

    The sample is the ``max_examples`` labelled documents with the lowest id hashes, regardless of corpus
    size. Training uses the full text, as scoring does. The model does not depend on input row order.

    Rows with a null id or a label other than 0 or 1 are ignored. Multiple labels for a document are
    averaged, and duplicate rows count once. If all labels agree, every text gets that label as its
    score; if there are no labels, every text gets 1.
    """
    doc_id = F.col(id_column).alias("id")
    sort_keys = F.xxhash64("id", F.lit(seed)), "id"
    sampled_labels = (
        labels.select(doc_id, F.col(label).cast("double").alias("label"))
        .where("label IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
        .join(docs.select(doc_id), "id", "left_semi")
        .orderBy(*sort_keys)
        .limit(max_examples)
    )
    sample = (
        docs.select(doc_id, to_utf8(text).alias("data"))
        .join(F.broadcast(sampled_labels), "id")
        .distinct()
        .orderBy(*sort_keys, "data")
        .limit(max_examples)
        .collect()
    )
    targets = np.array([row.label for row in sample])
    if len(set(targets)) < 2:
        return QualityModel(None, sample[0].label if sample else 1.0)
    examples = [chunk_texts([bytes(row.data)])[0] for row in sample]
    return QualityModel(fit(examples, targets, steps=steps, seed=seed))


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    text: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the documents that score at least ``min_score``."""
    return docs.where(model.score(text) >= min_score)
