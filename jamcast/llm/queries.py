"""Queries that apply each operator to a full table, stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcast.llm import (
    contamination,
    main_text,
    mixing,
    passages,
    quality,
    secret_scan,
    similarity,
    tokens,
    urls,
)
from jamcast.llm.fingerprints import build_lexicon, with_fingerprint
from jamcast.llm.spans import total_length
from jamcast.llm.texts import to_utf8
from jamcast.sources.folders import new_workspace

TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
URL_RULES = (
    urls.Rule("block", "net", "/"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.with_copy_counts(docs, mixing.assign_cyclic_weights(docs)).selectExpr(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        "mix.size * mix.copies AS taken",
        "mix.copies",
        "source",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's signatures using a lexicon built from the same corpus."""
    docs = _read_texts(spark, data_dir)
    return with_fingerprint(docs, build_lexicon(docs)).drop("text")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    return tokens.with_token_count(_read_texts(spark, data_dir), TOKENIZER).select(
        "doc_id",
        F.length(to_utf8("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest for the base kinds. Uses a new ledger."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return F.array_join(spans, ",")

    return secret_scan.with_secrets(
        _read_texts(spark, data_dir), new_workspace(spark)
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page, using the URL rules or a model trained on hosts with flagged words."""
    pages = read_table(spark, data_dir, "pages")
    word_costs = urls.learn_word_costs(pages, F.regexp_replace("html", "<[^<>]*>", " "))
    model = urls.train_url_model(
        pages, urls.has_flagged_host("url", word_costs), word_costs
    )
    classified = urls.with_verdict(pages.select("page_id", "url"), model, URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict", "log_odds")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and report each document's shared and removed bytes."""
    return passages.with_duplicate_spans(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.isnotnull("repeats").alias("has_repeats"),
        total_length(F.col("repeats.shared")).alias("n_shared_bytes"),
        total_length(F.col("repeats.redundant")).alias("n_removed_bytes"),
        F.coalesce("repeats.redundant", F.array()).alias("removed_spans"),
        passages.strip_duplicate_spans("text", "repeats").alias("text"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the lowest id in its connected component, linking documents at 80% shingle similarity."""
    return similarity.with_duplicate_group(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "group.n_shingles",
        "group.id AS component_id",
        "group.size AS component_size",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = main_text.with_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains a benchmark item, along with its best match."""
    return contamination.with_contamination_matches(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "size(leaks) AS n_items",
        "coalesce(get(leaks, 0).score, 0) AS score",
        "get(leaks, 0).item_id AS item_id",
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% test split, whose labels are excluded from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def fit_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the ``labels`` table, excluding the held-out split."""
    return quality.train_quality_model(
        _read_texts(spark, data_dir),
        read_table(spark, data_dir, "labels").where(~is_held_out()),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether it meets the filter threshold."""
    score = fit_quality_model(spark, data_dir).score()
    return _read_texts(spark, data_dir).select(
        "doc_id",
        is_held_out().alias("held_out"),
        score.alias("score"),
        (score >= quality.MIN_SCORE).cast("int").alias("predicted"),
    )
