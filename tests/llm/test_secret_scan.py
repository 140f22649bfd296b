"""Tests for the secret scanner. All credentials are synthetic."""

import pytest

from breachlake.llm import jobs
from breachlake.llm.secret_examples import generate_synthetic_findings
from breachlake.llm.secret_scan import PLACEHOLDER, SecretScanner
from breachlake.operators.frames import create_literal_df
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import to_multiset, get_final_plan, rows_of

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)

HEX_TOKEN = "0f1e2d3c4b5a69788796a5b4c3d2e1f001234567"
AWS_ACCESS_KEY = "AKIA" + "Q7ZM2XKV9BTW4NRD"

# Each case is (preceding text, candidate value, expected is_secret).
DETECTION_CASES = [
    ("the key ", AWS_ACCESS_KEY, True),
    ("ñandú 😀 and ", AWS_ACCESS_KEY, True),
    ('token = "', HEX_TOKEN, True),
    ("and password=", HEX_TOKEN[:18], True),
    ("sent with Bearer ", "q8Zr3LmX0vTn5KbW2yHd7PsJ", True),
    ("see commit ", HEX_TOKEN, False),
    ("the word ", "Donaudampfschifffahrt", False),
    ("password=", "your_password_here", False),
    ("token = ", "request_access_token", False),
    ("a card ", "4000123412341234", False),
]


@pytest.fixture(scope="module")
def scanner(spark):
    return jobs.train_default_scanner(spark)


def test_context_distinguishes_secrets_from_false_positives(spark, scanner):
    docs = create_documents_df(
        spark,
        enumerate(f"{prefix}{value} next" for prefix, value, _ in DETECTION_CASES),
    )
    findings = scanner.findings(docs).select("doc_id", "start", "length", "is_secret")
    assert sorted(rows_of(findings)) == [
        (n, len(prefix), len(value), is_secret)
        for n, (prefix, value, is_secret) in enumerate(DETECTION_CASES)
    ]


def test_private_keys_are_fully_redacted_in_each_format(spark, scanner):
    def build_key_block(label: str, *headers: str) -> str:
        lines = [
            f"-----BEGIN {label}-----",
            *headers,
            HEX_TOKEN,
            "Zg==",
            f"-----END {label}-----",
        ]
        return "\n".join(lines)

    keys = [
        build_key_block("PRIVATE KEY"),
        build_key_block(
            "RSA PRIVATE KEY",
            "Proc-Type: 4,ENCRYPTED",
            "DEK-Info: AES-128-CBC,0F1E",
            "",
        ),
        build_key_block("PGP PRIVATE KEY BLOCK", "Version: 2.1", ""),
    ]
    keys += [key.replace("\n", r"\n") for key in keys]
    docs = create_documents_df(
        spark, enumerate(f'{{"private_key": "{key}"}}' for key in keys)
    )
    redacted = [row.text for row in scanner.redact(docs).collect()]
    assert redacted == [f'{{"private_key": "{PLACEHOLDER}"}}'] * len(keys)


def test_accuracy_on_held_out_findings(spark, scanner):
    held_out_df = generate_synthetic_findings(
        spark, rows=600, first_row=10**6
    ).selectExpr("concat(before, value, after) AS text", "path", "is_secret AS truth")
    redacted = scanner.redact(held_out_df, "path").collect()
    confusion_matrix = to_multiset(
        (row.truth, PLACEHOLDER in row.text) for row in redacted
    )
    assert confusion_matrix[True, True] + confusion_matrix[False, False] >= 0.96 * 600


def test_edge_case_rows_are_fully_scanned_and_only_secrets_are_redacted(spark, scanner):
    long_text = f"{AWS_ACCESS_KEY} {generate_text(40_000, 1)} sha1: {HEX_TOKEN} and password={HEX_TOKEN}"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (None, AWS_ACCESS_KEY),
        (4, AWS_ACCESS_KEY),
        (4, AWS_ACCESS_KEY),
    ]
    docs = create_documents_df(
        spark, rows, "hits", "x", "c", "gaps", "path", "a.b"
    ).selectExpr("*", "string(NULL) AS source")

    findings = (
        scanner.findings(docs, "source").where("is_secret").select("doc_id", "start")
    )
    redacted = scanner.redact(docs, "source")

    assert to_multiset(findings.collect()) == to_multiset(
        [(3, 0), (3, len(long_text) - 40), (None, 0), (4, 0)]
    )
    expected_text = long_text.replace(AWS_ACCESS_KEY, PLACEHOLDER).replace(
        f"={HEX_TOKEN}", f"={PLACEHOLDER}"
    )
    assert [row.text for row in redacted.collect()] == [
        None,
        "",
        expected_text,
        *[PLACEHOLDER] * 3,
    ]
    assert redacted.columns == docs.columns
    assert scanner.findings(docs.limit(0)).isEmpty()


def test_custom_labels_determine_redaction(spark):
    path_labels = [("prod.env", True), ("docs/a", False)]
    labelled_rows = [
        (f"{HEX_TOKEN}{n}", None, "", *path_labels[n % 2]) for n in range(60)
    ]
    invalid_rows = [
        (None, "", "", "", True),
        ("", "", "", "", True),
        (HEX_TOKEN, "", "", None, None),
    ]
    custom_scanner = SecretScanner.fit(
        create_literal_df(spark, FINDINGS_SCHEMA, labelled_rows + invalid_rows),
        trees=30,
        depth=6,
    )
    docs = create_literal_df(
        spark,
        "text string, file string",
        [(HEX_TOKEN, "app.env"), (HEX_TOKEN, "docs/b")],
    )
    assert [row.text for row in custom_scanner.redact(docs, "file").collect()] == [
        PLACEHOLDER,
        HEX_TOKEN,
    ]

    fallback_scanner = SecretScanner.fit(
        create_literal_df(spark, FINDINGS_SCHEMA, invalid_rows)
    )
    assert [row.text for row in fallback_scanner.redact(docs).collect()] == [
        PLACEHOLDER
    ] * 2


def test_redaction_plan_has_no_python_udfs_or_shuffle(spark, scanner, small_dir):
    plan = get_final_plan(
        scanner.redact(jobs.read_corpus_table(spark, small_dir, "documents"))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))
