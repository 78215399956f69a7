"""Test secret detection against Python regexes, and incremental scanning with the ledger. All credentials are fake."""

import hashlib
import re
from random import Random

from jamcast.llm import queries, secret_scan
from jamcast.llm.secret_scan import BASE_RULES, Rule
from tests.compare import assert_rows
from tests.llm.corpus import DOCUMENTS, SECRET, index_by_doc_id, texts, write_corpus
from tests.tables import create_df

QUERY = queries.secret_findings

_BASE_RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


def _reference_scan_result(doc_id, text):
    findings = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, min_length)) in enumerate(_BASE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in sorted(findings)
    )
    counts = (sum(finding[2] == kind for finding in findings) for kind in _BASE_RULES)
    return doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans


def test_edge_case_findings_match_reference(result_on, odd_corpus):
    assert_rows(
        result_on(odd_corpus), [_reference_scan_result(*row[:2]) for row in DOCUMENTS]
    )


def test_empty_corpus_returns_no_rows(result_on, empty_corpus):
    assert result_on(empty_corpus).num_rows == 0


def test_random_near_misses_and_overlaps_match_reference(spark, tmp_path):
    rng = Random(4)
    fragments = [
        "token",
        "API_KEY",
        "toKen",
        "AKIA",
        "ABCD1234",
        "0123456789ab",
        *":= '\"\né😀x",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=25))) for doc_id in range(3000)
    ] + [(-1, f"é{SECRET}" * 20_000)]
    assert_rows(
        QUERY(spark, write_corpus(tmp_path, documents=rows)),
        [_reference_scan_result(*row) for row in rows],
    )


def test_incremental_run_scans_only_new_blobs_and_new_rules(spark, tmp_path):
    ledger_dir = str(tmp_path / "ledger")
    path_columns = ["revision", "file"]
    history = [
        (1, "a", SECRET),
        (1, "b", "pin 1234"),
        (2, "moved", SECRET),
        (3, "b", "pin 9876"),
    ]

    def create_history_df(max_revision):
        return create_df(
            spark,
            "revision INT, file STRING, text STRING",
            [row for row in history if row[0] <= max_revision],
        )

    def scan_and_count_rules(max_revision, rules):
        blobs_df = secret_scan.update_ledger(
            create_history_df(max_revision), ledger_dir, rules, path=path_columns
        )
        return sorted(len(blob.rule_versions) for blob in blobs_df.collect())

    rules = *BASE_RULES[1:], Rule("pin", "[0-9]{4}", "pin ")
    assert scan_and_count_rules(1, BASE_RULES) == [3, 3]
    assert scan_and_count_rules(2, BASE_RULES) == [0, 0]
    assert scan_and_count_rules(3, rules) == [1, 1, 3]
    findings_df = secret_scan.with_secrets(
        create_history_df(3), ledger_dir, rules, path=path_columns
    )
    assert_rows(
        findings_df.selectExpr(*path_columns, "inline(secrets)").drop(
            "value_start", "value_end"
        ),
        [
            (1, "a", "hex", 0, 32),
            (1, "b", "pin", 0, 8),
            (2, "moved", "hex", 0, 32),
            (3, "b", "pin", 0, 8),
        ],
    )
    assert secret_scan.read_ledger(spark, ledger_dir).count() == 5


def test_redacts_every_secret_type_without_python_udfs(spark, tmp_path, capsys):
    cases = {
        f"é token='{SECRET}' 😀 AKIA{'X' * 16}.": "é token='<SECRET>' 😀 <SECRET>.",
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----\n": "<SECRET>\n",
        f"ghp_{'x' * 36} eyJ{'x' * 8}.eyJ{'y' * 8}.{'z' * 16}": "<SECRET> <SECRET>",
        "db://user:madeup@host/ http://host:8080/a@b": "db://user:<SECRET>@host/ http://host:8080/a@b",
        "a token of thanks": "a token of thanks",
        None: None,
    }
    redacted_df = secret_scan.redact(texts(spark, list(cases)), str(tmp_path))
    assert index_by_doc_id(redacted_df, "text") == dict(enumerate(cases.values()))
    redacted_df.explain()
    assert "Python" not in capsys.readouterr().out
