"""Incremental secret scanning across every version of every file.

Each text is a *blob*, identified by its content hash, and each rule has a *version*, the hash of
its definition. A ledger records which rule versions each blob has been scanned with, and their
findings. A run scans only the pairs missing from the ledger: the new blobs of a new commit, or
just the rule that changed. The findings are then joined back to every path that contains the blob.

The ledger stores offsets, never the secrets themselves. Everything here runs in the JVM.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jamcast.functions.columns import ColumnLike, as_column
from jamcast.llm.bloom import split_by_bloom_filter
from jamcast.llm.frames import left_join_lookup, materialize, unique_column_name
from jamcast.llm.spans import merge_spans, replace_spans
from jamcast.llm.texts import content_hash, null_to_empty
from jamcast.operators.skew import find_hot_keys_from_counts, never_broadcast
from jamcast.sources.files import empty_dataframe, read_table
from jamcast.sources.folders import append_files, exists

LEDGER_SCHEMA = """
    blob BINARY,
    rule_versions ARRAY<STRING>,
    findings ARRAY<STRUCT<rule_version: STRING, start: INT, end: INT, value_start: INT, value_end: INT>>
"""
MASK = "<SECRET>"
PATHS_PER_SHARD = 1000


@dataclass(frozen=True)
class Rule:
    """A detection rule: ``secret`` must match directly after ``context`` and span at least ``min_length`` characters.

    Both are Java regexes without capturing groups. Matches are leftmost and non-overlapping.
    """

    kind: str
    secret: str
    context: str = ""
    min_length: int = 1

    @property
    def pattern(self) -> str:
        """The full regex, with the secret as its only capturing group."""
        return f"{self.context}({self.secret})"

    @property
    def version(self) -> str:
        """A hash that changes whenever the rule's pattern or minimum length changes."""
        return hashlib.sha256(f"{self.min_length} {self.pattern}".encode()).hexdigest()[
            :16
        ]


BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The additional rules match the published formats of well-known credentials.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{1,31}-----",
    ),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Rule("url_password", r"[^\s/@]{3,}+(?=@)", r"://[^\s:/@]++:"),
)


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read the ledger, with one row per blob and run that scanned it. The result is empty if the directory is missing."""
    return (
        read_table(spark, ledger_dir, LEDGER_SCHEMA)
        if exists(spark, ledger_dir)
        else empty_dataframe(spark, LEDGER_SCHEMA)
    )


def _steps(text: Column, rule: Rule) -> Column:
    """Return each match's end-offset delta, its length (null if the secret is too short) and its secret's byte length."""
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, 1).alias("secret"),
    )
    deltas = F.transform(
        matches,
        lambda match: F.struct(
            F.lit(rule.version).alias("rule_version"),
            (F.length(match.gap) + F.length(match.whole)).alias("chars_on"),
            (F.octet_length(match.gap) + F.octet_length(match.whole)).alias("bytes_on"),
            F.when(
                F.length(match.secret) >= rule.min_length, F.length(match.whole)
            ).alias("n_chars"),
            F.octet_length(match.secret).alias("n_bytes"),
        ),
    )
    needs_scan = F.array_contains("rule_versions", rule.version)
    return F.when(needs_scan & text.rlike(rule.pattern), deltas).otherwise(F.array())


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each ``text`` with the rules listed in ``rule_versions``, and return one ledger row per ``blob``."""
    deltas = (
        blobs.select(
            "blob",
            "rule_versions",
            F.concat(*(_steps(F.col("text"), rule) for rule in rules)).alias("steps"),
        )
        .select(
            "blob", "rule_versions", F.posexplode_outer("steps").alias("number", "step")
        )
        .repartition("blob")
        .distinct()
        .select("blob", "rule_versions", "number", "step.*")
    )
    cumulative_window = (
        Window.partitionBy("blob", "rule_version")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end, value_end = (
        F.sum(column).over(cumulative_window).cast("int")
        for column in ("chars_on", "bytes_on")
    )
    finding = F.expr(
        "(rule_version, `end` - n_chars AS start, `end`, value_end - n_bytes AS value_start, value_end)"
    )
    findings = F.collect_list(F.when(F.isnotnull("n_chars"), finding))
    match_offsets = deltas.withColumns({"end": end, "value_end": value_end})
    return match_offsets.groupBy("blob", "rule_versions").agg(
        findings.alias("findings")
    )


def update_ledger(
    file_versions: DataFrame,
    ledger_dir: str,
    rules: Sequence[Rule] = RULES,
    *,
    path: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Scan each blob in ``file_versions`` with the rules not yet applied to it, and append the results to the ledger.

    ``path`` lists the columns that locate a file version, such as repository, commit and file. Returns
    every ``blob`` with its row ``count`` and the ``rule_versions`` it was scanned with in this run.

    Each ledger row is self-contained, so interrupted and concurrent runs are safe.
    """
    if not rules or len({rule.version for rule in rules}) < len(rules):
        raise ValueError(
            "a scan needs at least one rule, and no two that find the same"
        )
    keyed_versions = file_versions.select(
        content_hash(text).alias("blob"),
        F.xxhash64(*path).alias("place"),
        null_to_empty(text).alias("text"),
    )
    scan_history = (
        read_ledger(file_versions.sparkSession, ledger_dir)
        .groupBy("blob")
        .agg(F.collect_set("rule_versions").alias("runs"))
    )
    pending_rules = F.array_except(
        F.lit([rule.version for rule in rules]),
        F.coalesce(F.flatten("runs"), F.array()),
    )
    blobs = materialize(
        keyed_versions.groupBy("blob")
        .agg(F.min("place").alias("place"), F.count("*").alias("count"))
        .join(scan_history, "blob", "left")
        .select("blob", "place", "count", pending_rules.alias("rule_versions"))
    )
    pending_blobs = blobs.where("size(rule_versions) > 0")
    if not pending_blobs.isEmpty():
        # Joining on the path hash selects one copy of each blob. The Bloom filter drops most other rows before the shuffle.
        candidates, _ = split_by_bloom_filter(
            keyed_versions, pending_blobs, "xxhash64(blob, place)"
        )
        scan_results = _scan_blobs(
            candidates.join(never_broadcast(pending_blobs), ["blob", "place"]), rules
        )
        append_files(file_versions.sparkSession, ledger_dir, scan_results.write.parquet)
    return blobs.drop("place")


def _read_findings(
    spark: SparkSession, ledger_dir: str, rules: Sequence[Rule]
) -> DataFrame:
    """Return ``secrets`` for each blob with findings for ``rules``, sorted by start offset and then by rule order."""
    findings = read_ledger(spark, ledger_dir).select("blob", F.inline("findings"))
    rule_position = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule_version")
    ).cast("int")
    kinds = F.lit([rule.kind for rule in rules])
    offset_fields = ("start", "end", "value_start", "value_end")
    secrets = F.transform(
        F.sort_array(F.collect_set(F.struct("start", "rule", *offset_fields[1:]))),
        lambda finding: F.struct(
            F.element_at(kinds, finding.rule).alias("kind"),
            *(finding[name].alias(name) for name in offset_fields),
        ),
    )
    return (
        findings.withColumn("rule", rule_position)
        .where("rule > 0")
        .groupBy("blob")
        .agg(secrets.alias("secrets"))
    )


def with_secrets(
    file_versions: DataFrame,
    ledger_dir: str,
    rules: Sequence[Rule] = RULES,
    *,
    path: Sequence[str] = ("doc_id",),
    text: str = "text",
    output: str = "secrets",
) -> DataFrame:
    """Update the ledger in ``ledger_dir`` and add an array column ``output`` with the secrets found in each row.

    Each secret has a ``kind``, and the ``start`` and exclusive ``end`` of its full match as zero-based code
    point offsets. ``value_start`` and ``value_end`` are the byte offsets of the credential, excluding its context.
    Secrets of different kinds may overlap. Null and empty texts have none. Rows with the same text have
    the same secrets, whether their paths are different, equal or null.
    """
    blobs = update_ledger(file_versions, ledger_dir, rules, path=path, text=text)
    hot_keys = find_hot_keys_from_counts(
        blobs.selectExpr("blob AS key", "count"), PATHS_PER_SHARD
    )
    findings = materialize(
        _read_findings(file_versions.sparkSession, ledger_dir, rules)
    ).toDF("key", output)
    joined = left_join_lookup(
        file_versions,
        content_hash(text),
        findings,
        hot=hot_keys,
        spread_by=F.xxhash64(*path),
        sparse=True,
    )
    return joined.withColumn(output, F.coalesce(output, F.array()))


def mask_secrets(text: ColumnLike, secrets: ColumnLike, mask: str = MASK) -> Column:
    """Replace each credential with ``mask``, merging overlapping spans. Texts without secrets are unchanged."""
    text = as_column(text)
    secrets = as_column(secrets)
    spans = merge_spans(secrets.value_start, secrets.value_end)
    # Regexes treat each invalid UTF-8 byte as a replacement character, so offsets refer to the sanitized text.
    return F.when(
        F.size(secrets) > 0, replace_spans(F.make_valid_utf8(text), spans, mask)
    ).otherwise(text)


def redact(
    docs: DataFrame,
    ledger_dir: str,
    rules: Sequence[Rule] = RULES,
    *,
    path: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Scan each text for secrets and redact them with :func:`mask_secrets`, preserving all rows and columns."""
    secrets_column = unique_column_name(docs, "secrets")
    docs_with_secrets = with_secrets(
        docs, ledger_dir, rules, path=path, text=text, output=secrets_column
    )
    return docs_with_secrets.withColumn(text, mask_secrets(text, secrets_column)).drop(
        secrets_column
    )
