"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import hashlib
import re
from random import Random
from statistics import fmean, pvariance
from string import ascii_letters

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    make_document_table,
    make_documents_df,
    generate_prose,
    collect_sorted_rows,
)
from tests.records import tuples
from wardlake.llm import randomness
from wardlake.llm.queries import document_secrets
from wardlake.llm.secret_scan import find_secrets, redact, redact_secrets, scan_secrets

FAKE_SECRET = "q7Zx2LmP9vTb4RkW8nYc3HdF6sJg1AeU"
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def random_string(rng: Random, encoding: str, length: int) -> str:
    return "".join(rng.choices("".join(randomness.ENCODINGS[encoding]), k=length))


def reference_spans(text: str) -> list[str]:
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_pattern_findings_match_reference_regexes(spark, tmp_path):
    rng = Random(1)
    fragments = [
        "Password",
        "ſecret",
        "API_KEY",
        "token",
        "=",
        ":",
        " ",
        '"',
        "😀",
        "AKIA",
        "\n",
    ]
    fragments += [
        "0123abcd",
        "ABCD2345",
        "deadbeef" * 3,
        "x.y",
        "token=",
        "AKIA" + "Q7" * 8,
    ]
    texts = [None, "", *("".join(rng.choices(fragments, k=25)) for _ in range(500))]
    pq.write_table(make_document_table(texts), tmp_path / "documents.parquet")
    rows = tuples(document_secrets(spark, str(tmp_path)))
    for text, (_, *counts, digest, spans) in zip(texts, rows, strict=True):
        expected = reference_spans(text or "")
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in REFERENCE_RULES
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span and not span.startswith("random")
        ] == expected


@pytest.mark.parametrize("encoding", ["hex", "base32", "base64"])
@pytest.mark.parametrize(
    "test",
    [
        randomness.uniformity_test,
        randomness.runs_test,
        randomness.serial_correlation_test,
    ],
)
def test_statistics_have_expected_mean_and_variance_on_random_strings(test, encoding):
    rng = Random(2)
    char_classes = randomness.ENCODINGS[encoding]
    results = [
        test(random_string(rng, encoding, 48), char_classes) for _ in range(3_000)
    ]
    z_scores = [result.random.deviations(result.statistic) for result in results]
    assert fmean(z_scores) == pytest.approx(0, abs=0.07)
    assert pvariance(z_scores) == pytest.approx(1, abs=0.15)


@pytest.mark.parametrize("encoding", randomness.ENCODINGS)
def test_random_key_recall_meets_minimum_for_each_length(encoding):
    rng = Random(3)
    for length, min_recall in ((20, 0.7), (32, 0.97), (64, 0.99)):
        keys = [random_string(rng, encoding, length) for _ in range(400)]
        assert fmean(bool(find_secrets(f"use {key} here")) for key in keys) > min_recall


@pytest.mark.parametrize(
    "text",
    [
        "Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean",
        "/usr/local/share/applications/mimeinfo",
        "MAXIMUM_NUMBER_OF_RETRIES_2024",
        "how-to-bake-bread-in-10-easy-steps",
        ascii_letters + "0123456789",
        "aB3" * 20,
        "31415926535897932384626433832795x",
    ],
)
def test_words_identifiers_and_patterns_are_not_flagged_as_random(text):
    assert [finding for finding in find_secrets(text) if finding.kind == "random"] == []


def test_redacts_key_after_prefix_or_inside_url_path():
    assert FAKE_SECRET not in redact(
        f"https://example.org/services/incoming/webhooks/deliveries/{FAKE_SECRET}"
    )
    assert FAKE_SECRET not in redact(f"made_up_{FAKE_SECRET}")


@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        (f"token={FAKE_SECRET}", ["assign"]),
        (f"api_key: {FAKE_SECRET}==", ["assign"]),
        (
            f"secret = v1.{FAKE_SECRET}.{FAKE_SECRET[::-1]} or {FAKE_SECRET}",
            ["assign", "random"],
        ),
        (f"{FAKE_SECRET}/{FAKE_SECRET[::-1]}", ["random"]),
    ],
)
def test_random_string_inside_another_finding_is_not_reported_twice(text, kinds):
    assert [finding.kind for finding in find_secrets(text)] == kinds


def test_benjamini_hochberg_threshold_tightens_with_more_tests_and_relaxes_with_weight():
    assert randomness.benjamini_hochberg([], [], 0.05) == []
    assert randomness.benjamini_hochberg([0.02], [1], 0.05) == [True]
    assert (
        randomness.benjamini_hochberg([0.02, 0.9, 0.9], [1, 1, 1], 0.05) == [False] * 3
    )
    assert randomness.benjamini_hochberg([0.02, 0.03, 0.9], [1, 1, 1], 0.05) == [
        True,
        True,
        False,
    ]
    assert randomness.benjamini_hochberg([0.02, 0.9, 0.9], [4, 1, 1], 0.05) == [
        True,
        False,
        False,
    ]


def test_redaction_merges_overlapping_secrets_and_leaves_no_findings():
    text = f"é token: {'0f' * 20}.tail, then {FAKE_SECRET}!"
    assert redact(text) == "é token: [REDACTED], then [REDACTED]!"
    assert find_secrets(redact(text)) == []


def test_assignment_span_includes_label_but_only_value_is_redacted():
    text = f'é token = "{"0f" * 12}"'
    assert [finding[:3] for finding in find_secrets(text)] == [
        ("assign", 2, 35),
        ("hex", 11, 35),
    ]
    assert redact(text) == 'é token = "[REDACTED]"'


def test_handles_nulls_duplicates_long_text_and_empty_input(spark):
    long_text = generate_prose(Random(4), 200_000)
    texts = [None, "", f"{long_text} {FAKE_SECRET}", FAKE_SECRET, FAKE_SECRET]
    ids = [0, 1, 2, None, None]
    docs_df = make_documents_df(spark, texts, ids=ids)
    start_offsets = tuples(scan_secrets(docs_df), "doc_id", "secrets.start")
    assert start_offsets == [
        (None, [0]),
        (None, [0]),
        (0, []),
        (1, []),
        (2, [len(long_text) + 1]),
    ]
    expected = [
        row | {"text": row["text"] and row["text"].replace(FAKE_SECRET, "[REDACTED]")}
        for row in collect_sorted_rows(docs_df)
    ]
    assert collect_sorted_rows(redact_secrets(docs_df)) == expected
    assert scan_secrets(make_documents_df(spark, [])).isEmpty()
