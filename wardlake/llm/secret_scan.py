"""Detect and redact credentials using regex patterns and randomness tests."""

import re
from collections.abc import Iterable, Iterator
from itertools import compress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm import randomness
from wardlake.llm.batches import limit_arrow_batch_size

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"
FALSE_DISCOVERY_RATE = 0.005
REDACTION_MARKER = "[REDACTED]"

_ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_VALUE_LENGTH = 6
_TOKEN_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}

# Below 20 characters, the tests have too little power to justify the multiple-testing penalty.
_ENCODED_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
_ALPHANUMERIC_TOKEN = re.compile(r"[A-Za-z0-9]{20,}")
_WORD_OR_NUMBER = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")

_FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "encoding": pa.string(),
        "p_value": pa.float64(),
        "label_length": pa.int64(),
    }
)
_FINDINGS_SCHEMA = (
    "array<struct<kind string, start bigint, end bigint, encoding string, p_value double,"
    " label_length bigint>>"
)


class Finding(NamedTuple):
    """A detected secret spanning the code point range [`start`, `end`).

    `encoding` and `p_value` are set for findings from the randomness tests. For assignments,
    `label_length` is the length in code points of the leading label, such as `token = "`.
    """

    kind: str
    start: int
    end: int
    encoding: str | None = None
    p_value: float | None = None
    label_length: int = 0


def find_secrets(text: str, fdr: float = FALSE_DISCOVERY_RATE) -> list[Finding]:
    """Return the secrets in `text`, sorted by start offset and then by kind in this order:

    - `assign`: a full password, token or key assignment with a value of six or more characters;
    - `access`: a cloud access key id;
    - `hex`: 24 or more hexadecimal digits;
    - `random`: a string flagged by the `randomness` tests, unless it is contained in another
      finding.

    The false discovery rate of `random` findings is controlled at `fdr` per text, so the threshold
    gets stricter as the number of candidates grows. Candidates are weighted by length because
    longer strings are more likely to be keys.
    """
    findings = [
        Finding("assign", *match.span(), label_length=match.start(1) - match.start())
        for match in _ASSIGNMENT.finditer(text if ":" in text or "=" in text else "")
        if len(match[1]) >= _MIN_VALUE_LENGTH
    ]
    candidates = []
    for token_match in _ENCODED_TOKEN.finditer(text):
        for kind, pattern in _TOKEN_PATTERNS.items():
            findings += [
                Finding(kind, *match.span())
                for match in pattern.finditer(text, *token_match.span())
            ]
        candidates += _test_token_randomness(text, token_match)

    lengths = [c.end - c.start for c in candidates]
    is_significant = randomness.benjamini_hochberg(
        [c.p_value for c in candidates], lengths, fdr
    )
    findings += compress(candidates, is_significant)
    kind_order = (*PATTERN_KINDS, RANDOM_KIND)
    findings.sort(
        key=lambda finding: (
            finding.start,
            kind_order.index(finding.kind),
            -finding.end,
        )
    )
    return list(_drop_covered_random_findings(findings))


def redact(
    text: str, fdr: float = FALSE_DISCOVERY_RATE, marker: str = REDACTION_MARKER
) -> str:
    """Replace each secret in `text` with `marker`. Overlapping secrets share one marker.

    Assignment labels are not sensitive and are preserved.
    """
    parts, max_end = [], 0
    for start, end in sorted(
        (x.start + x.label_length, x.end) for x in find_secrets(text, fdr)
    ):
        if start >= max_end:
            parts += [text[max_end:start], marker]
        max_end = max(max_end, end)
    return "".join([*parts, text[max_end:]])


def find_secrets_column(
    text: Column | str, fdr: float = FALSE_DISCOVERY_RATE
) -> Column:
    """Apply `find_secrets` to a column, returning an array of structs."""

    @F.arrow_udf(_FINDINGS_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_secrets(x.as_py() or "", fdr) for x in texts],
            pa.list_(_FINDING_ARROW_TYPE),
        )

    return scan(text)


def scan_secrets(docs: DataFrame, fdr: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Return each row's `doc_id` and an array of the `secrets` in its `text`, without a shuffle.

    Null or empty text yields an empty array, and long text is never truncated. Rows are scanned
    independently, including duplicates and rows with a null `doc_id`. Other columns are ignored.
    Empty input produces an empty result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        "doc_id",
        find_secrets_column(F.col("text").cast("string"), fdr).alias("secrets"),
    )


def redact_secrets(
    docs: DataFrame, fdr: float = FALSE_DISCOVERY_RATE, marker: str = REDACTION_MARKER
) -> DataFrame:
    """Redact secrets in the `text` column, preserving all rows, other columns and nulls."""

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        values = (text.as_py() for text in texts)
        return pa.array(
            [value and redact(value, fdr, marker) for value in values], pa.string()
        )

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("text", redact_batch(F.col("text").cast("string")))


def _drop_covered_random_findings(
    sorted_findings: Iterable[Finding],
) -> Iterator[Finding]:
    max_end = 0
    for finding in sorted_findings:
        if finding.kind != RANDOM_KIND or finding.end > max_end:
            yield finding
        max_end = max(max_end, finding.end)


def _test_token_randomness(text: str, token_match: re.Match) -> Iterator[Finding]:
    """Test the full token, then each long alphanumeric part in case a key has a prefix or path."""
    part_spans = (
        part.span() for part in _ALPHANUMERIC_TOKEN.finditer(text, *token_match.span())
    )
    for start, end in dict.fromkeys([token_match.span(), *part_spans]):
        token = text[start:end]
        if not _WORD_OR_NUMBER.fullmatch(token) and (
            encoding := randomness.infer_encoding(token)
        ):
            yield Finding(
                RANDOM_KIND, start, end, encoding, randomness.p_value(token, encoding)
            )
