"""Detect and redact credentials.

Three regular expressions match the common formats. In addition, assignment-aware lexing finds the literals they miss:
those that contain unusual characters, use other sensitive names, or are defined as a constant and assigned elsewhere.
"""

import re
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from fleetmeter.llm.assignments import find_sensitive_literals
from fleetmeter.llm.batches import map_rows, make_text_udf
from fleetmeter.llm.tables import TEXT, select_id_and_text

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "literal")
MIN_SCORE = 0.5
REDACTED = "<SECRET>"

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS_KEY_PATTERN = re.compile("AKIA[A-Z0-9]{12,}")
_HEX_PATTERN = re.compile("[0-9a-f]{32,}")
_MIN_ASSIGNED_VALUE_LENGTH = 8
_HEX_AS_ZERO = bytes.maketrans(b"123456789abcdef", b"0" * 15)
_FINDINGS_SCHEMA = "array<struct<kind string, start int, end int, value_start int, name string, score double>>"


class Finding(NamedTuple):
    """A match spanning the code points ``[start, end)``; the secret value begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int
    name: str | None = None
    score: float = 1.0


def scan_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return ``doc_id`` and ``findings`` (sorted by start, then kind) for every input row, regardless of its id.

    The kinds are ``assign`` (a sensitive keyword with a value of 8 or more characters), ``access`` (an access key id),
    ``hex`` (32 or more hexadecimal digits) and ``literal`` (found by lexing, scoring at least ``min_score``). Findings
    of different kinds may overlap. Texts are never truncated, and a null or empty text has no findings. Other columns
    are not read, and empty input produces no rows.
    """
    schema = f"doc_id bigint, findings {_FINDINGS_SCHEMA}"
    return map_rows(
        select_id_and_text(docs),
        lambda doc_id, text: [(doc_id, find_secrets(text, min_score))],
        schema,
    )


def redact_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace every secret that ``scan_secrets`` detects with ``<SECRET>``. Other texts and columns are unchanged."""
    redact_udf = make_text_udf(
        docs.sparkSession, lambda text: _redact_text(text, min_score), "string"
    )
    return docs.withColumn("text", coalesce(redact_udf(expr(TEXT)), "text"))


def find_secrets(text: str, min_score: float = MIN_SCORE) -> list[Finding]:
    """Return the findings for a single text."""
    findings = [
        Finding("access", *match.span(), match.start())
        for match in _ACCESS_KEY_PATTERN.finditer(text)
    ]
    if b"0" * 32 in text.encode().translate(_HEX_AS_ZERO):
        findings += (
            Finding("hex", *match.span(), match.start())
            for match in _HEX_PATTERN.finditer(text)
        )
    if any(operator in text for operator in ("=", ":", ">", "define")):
        assignments = (
            match
            for match in _ASSIGNMENT_PATTERN.finditer(text)
            if len(match[2]) >= _MIN_ASSIGNED_VALUE_LENGTH
        )
        findings += (
            Finding("assign", *match.span(), match.start(2), match[1])
            for match in assignments
        )
        literals = find_sensitive_literals(text, min_score)
        findings += (
            Finding("literal", start, end, start, name, score)
            for start, end, name, score in literals
        )
    return sorted(
        findings,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def _redact_text(text: str, min_score: float) -> str | None:
    """Return the redacted text, or None if it has no secrets, to avoid serialising unchanged text back to the JVM."""
    segments, position = [], 0
    for start, end in sorted(
        (finding.value_start, finding.end) for finding in find_secrets(text, min_score)
    ):
        if start > position or not segments:
            segments.append(text[position:start])
        position = max(position, end)
    return REDACTED.join([*segments, text[position:]]) if segments else None
