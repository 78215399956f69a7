"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and reweight.

The data directory contains ``documents``, ``labels`` and ``benchmark``, each as ``<name>.parquet``. Each stage
consumes the previous stage's output, and all but the last preserve the schema. Null text is treated as
an empty string, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcast.llm import contamination, mixing, quality, secret_scan, similarity
from jamcast.llm.frames import materialize
from jamcast.llm.queries import fit_quality_model, read_table
from jamcast.sources.folders import new_workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels``. Keep all of them if there are no labels."""
    return quality.filter_by_quality(docs, fit_quality_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each group of exact or near duplicates. Documents without words are always kept."""
    return similarity.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a ``benchmark`` item."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update ``n_chars``. No documents are dropped, and null text stays null."""
    redacted = secret_scan.redact(docs, new_workspace(spark))
    n_chars = F.when(
        F.col("text").contains(secret_scan.MASK), F.length("text")
    ).otherwise(F.col("n_chars"))
    return (
        redacted.withColumn("n_chars", n_chars)
        if "n_chars" in docs.columns
        else redacted
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to the cyclic weights 1, 2, 3, 1, ... Copies are numbered in ``epoch``."""
    return mixing.mix_corpus(docs, mixing.assign_cyclic_weights(docs))


PIPELINE_STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
