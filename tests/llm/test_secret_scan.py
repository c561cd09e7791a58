"""All credentials in this file are synthetic test data."""

import hashlib
import json
import random
import textwrap
import time
from dataclasses import replace

import pytest

from pairsim.arrays import create_local_dataframe
from pairsim.llm.queries import secret_report
from pairsim.llm.secret_scan import BASE_RULES, RULES, SecretRule, SecretLedger
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    make_prose,
    load_document_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, count_shuffled_rows

HEX_DIGITS = "0123456789abcdef"
FAKE_ACCESS_KEY = "AKIA" + "MADEUP01" * 2
BEGIN, END = (f"-----{marker} TEST PRIVATE KEY-----" for marker in ("BEGIN", "END"))
FAKE_PEM_BODY = ("MADEUP+/" * 8 + "\n") * 3 + "MADEUP=="


def spans(row) -> list[tuple]:
    return [(finding.kind, finding.start, finding.end) for finding in row.findings]


def test_base_rules_match_brute_force(spark, out_dir):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "paſſword",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "AKIA",
        "ABCDEFG",
        "abcdef12",
        "😀",
        "x/+",
    ]
    texts = {doc_id: "".join(rng.choices(fragments, k=80)) for doc_id in range(400)}
    rows = (
        SecretLedger(spark, out_dir, BASE_RULES).scan(documents(spark, texts)).collect()
    )
    assert {kind for row in rows for kind, *_ in spans(row)} == {
        "assign",
        "access",
        "hex",
    }
    assert all(
        sorted(spans(row))
        == sorted(brute_force.find_baseline_secrets(texts[row.doc_id]))
        for row in rows
    )


def test_incremental_scan_processes_only_new_blobs_and_rule_versions(
    spark, out_dir, either_join
):
    def run_scan(rules, revisions):
        ledger = SecretLedger(spark, out_dir, rules)
        last_commit = ledger.commits.last()
        revisions_df = create_local_dataframe(
            spark, revisions, "path STRING, revision INT, text STRING"
        )
        findings_df = ledger.scan(revisions_df, ["path", "revision"])
        n_scanned_pairs = sum(
            len(row.rules) for row in ledger.commits.read(after=last_commit).collect()
        )
        return n_scanned_pairs, {
            (row.path, row.revision): [kind for kind, *_ in spans(row)]
            for row in findings_df.collect()
        }

    history = [("a", 1, HEX_DIGITS), ("a", 2, "clean"), ("b", 1, HEX_DIGITS)]
    initial_findings = {("a", 1): ["hex"], ("a", 2): [], ("b", 1): ["hex"]}
    assert run_scan(BASE_RULES, history) == (2 * 3, initial_findings)
    assert run_scan(BASE_RULES, history) == (0, initial_findings)

    history += [("c", 1, HEX_DIGITS), ("c", 2, FAKE_ACCESS_KEY)]
    assert run_scan(BASE_RULES, history) == (
        3,
        {**initial_findings, ("c", 1): ["hex"], ("c", 2): ["access"]},
    )

    updated_rules = [
        *BASE_RULES[:2],
        replace(BASE_RULES[2], min_length=17),
        SecretRule("word", "clean"),
    ]
    empty_findings = dict.fromkeys([("a", 1), ("b", 1), ("c", 1)], [])
    assert run_scan(updated_rules, history) == (
        3 * 2,
        {**empty_findings, ("a", 2): ["word"], ("c", 2): ["access"]},
    )


def test_redacts_secrets_and_preserves_surrounding_text(spark, out_dir):
    key = "-----BEGIN TEST PRIVATE KEY-----\nMADEUP+/=\n-----END TEST PRIVATE KEY-----"
    cases = {
        f'é token = "{HEX_DIGITS}" and {FAKE_ACCESS_KEY}.': 'é token = "[REDACTED]" and [REDACTED].',
        f"{key} after": "[REDACTED] after",
        "db://admin:madeup@host.example/x": "db://admin:[REDACTED]@host.example/x",
        "Bearer " + "madeUp" * 4: "Bearer [REDACTED]",
        "ghp_" + "madeUp" * 6: "[REDACTED]",
        "eyJmadeUpHead.eyJmadeUpBody.madeUp": "[REDACTED]",
        "token = short, see http://host.example:80/a@b": "token = short, see http://host.example:80/a@b",
    }
    redacted_df = SecretLedger(spark, out_dir).redact(
        documents(spark, list(enumerate(cases)))
    )
    assert collect_sorted_rows(redacted_df) == list(enumerate(cases.values()))


def test_redacts_entire_key_regardless_of_formatting(spark, out_dir):
    key = f"{BEGIN}\n{FAKE_PEM_BODY}\n{END}"
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,MADEUP\n"
    cases = {
        "key: |\n"
        + textwrap.indent(key, "    ")
        + "\nnext: 1": "key: |\n    [REDACTED]\nnext: 1",
        json.dumps({"key": key, "next": 1}).replace(
            "/", "\\/"
        ): '{"key": "[REDACTED]", "next": 1}',
        f"{BEGIN}\n{headers}\n{FAKE_PEM_BODY}\n{END}.".replace(
            "\n", "\r\n"
        ): "[REDACTED].",
        key.replace("\n", " ").replace("KEY", "KEY BLOCK")
        + f" and {key}": "[REDACTED] and [REDACTED]",
        f"{BEGIN}\n{headers}\n{FAKE_PEM_BODY}\nIt was cut off. {key}": "[REDACTED]\nIt was cut off. [REDACTED]",
        json.dumps(f"{BEGIN}\n{FAKE_PEM_BODY}").replace("/", "\\/")
        + " is all": '"[REDACTED]" is all',
        textwrap.indent(f"{BEGIN}\n{FAKE_PEM_BODY}", "> "): "> [REDACTED]",
        f"Such a file starts with {BEGIN} and goes on.": "Such a file starts with [REDACTED] and goes on.",
        f"eyJ-eyJ eyJ{'madeUp' * 1000}.eyJmadeUpBody.madeUp!": "eyJ-eyJ [REDACTED]!",
    }
    redacted_df = SecretLedger(spark, out_dir).redact(
        documents(spark, list(enumerate(cases)))
    )
    assert collect_sorted_rows(redacted_df) == list(enumerate(cases.values()))


@pytest.mark.parametrize(
    "unit",
    [
        "-eyJ",
        "eyJmadeUpHead.",
        BEGIN,
        BEGIN + " x",
        "-----BEGIN ",
        "-",
        "://a:",
        "token ",
    ],
)
def test_scans_adversarial_input_in_linear_time(unit):
    text = BEGIN + unit * (300_000 // len(unit))
    start_time = time.process_time()
    assert [finding for rule in RULES for finding in rule.find(text)]
    assert time.process_time() - start_time < 3


def test_redaction_shuffles_only_texts_with_candidate_secrets(
    spark, out_dir, either_join
):
    docs = spark.range(5000).selectExpr(
        "id AS doc_id", f"id || if(id % 100 = 0, ' {HEX_DIGITS}', '') AS text"
    )
    redacted_df = SecretLedger(spark, out_dir).redact(docs)
    assert collect_sorted_rows(redacted_df) == [
        (doc_id, str(doc_id) + " [REDACTED]" * (doc_id % 100 == 0))
        for doc_id in range(5000)
    ]
    assert count_shuffled_rows(redacted_df, "text") < 70


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(
    spark, out_dir, either_join
):
    long_text = make_prose(200_000, 1) + " "
    rows = [
        (None, HEX_DIGITS),
        (1, None),
        (2, ""),
        (3, HEX_DIGITS),
        (3, HEX_DIGITS),
        (4, long_text + FAKE_ACCESS_KEY),
        (5, "a" * 1_000_000),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "blob", "findings", "name")
    ledger = SecretLedger(spark, out_dir)
    scanned_rows = sorted(ledger.scan(docs).collect(), key=lambda row: row.doc_id or 0)
    hex_spans = [("hex", 0, 16)]
    access_key_spans = [("access", len(long_text), len(long_text) + 20)]
    assert [*map(spans, scanned_rows)] == [
        hex_spans,
        [],
        [],
        hex_spans,
        hex_spans,
        access_key_spans,
        [("hex", 0, 1_000_000)],
    ]
    assert scanned_rows[1].blob == scanned_rows[2].blob == hashlib.sha256().hexdigest()

    redacted_df = ledger.redact(docs)
    mask = "[REDACTED]"
    assert redacted_df.columns == docs.columns
    assert [text for _, text in collect_sorted_rows(redacted_df, "doc_id", "text")] == [
        mask,
        None,
        "",
        mask,
        mask,
        long_text + mask,
        mask,
    ]


def test_redacts_heavily_duplicated_text_and_preserves_map_column(
    spark, out_dir, either_join
):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", f"'{HEX_DIGITS}' AS text", "map('no', id) AS tags"
    )
    rows = SecretLedger(spark, out_dir).redact(docs).collect()
    assert sorted(rows) == [
        (doc_id, "[REDACTED]", {"no": doc_id}) for doc_id in range(3000)
    ]


def test_handles_empty_input(spark, out_dir):
    ledger = SecretLedger(spark, out_dir)
    assert (
        ledger.scan(documents(spark, {})).count()
        == ledger.redact(documents(spark, {})).count()
        == 0
    )


def test_report_includes_spans_counts_and_checksum(spark, small_dir):
    texts = load_document_texts(small_dir)
    rows = secret_report(spark, small_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        baseline_spans = brute_force.find_baseline_secrets(texts[row.doc_id])
        assert (
            row.base_sha256
            == hashlib.sha256(
                brute_force.format_spans(baseline_spans).encode()
            ).hexdigest()
        )
        assert all(
            row[f"n_{rule.kind}"]
            == sum(kind == rule.kind for kind, *_ in baseline_spans)
            for rule in BASE_RULES
        )
        assert {brute_force.format_spans([span]) for span in baseline_spans} <= set(
            row.spans.split(",")
        )
