"""Credential detection and redaction using three regex patterns and a trained tagger."""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, coalesce, col, struct

from estate_audit.llm.batches import sanitized_text, with_arrow_columns
from estate_audit.llm.secret_examples import generate_synthetic_examples
from estate_audit.llm.secret_tagger import SecretTagger
from estate_audit.llm.selection import sample

# (regex, minimum length) for credential assignments, AWS access key ids and hex strings. The full
# match is reported if its capture group meets the minimum length.
PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
TAGGED = "tagged"

Finding = tuple[str, int, int]


@cache
def default_tagger() -> SecretTagger:
    """Return a tagger trained on synthetic examples of common credential formats."""
    return SecretTagger.fit(generate_synthetic_examples())


def fit_secret_tagger(labelled: DataFrame, max_examples: int = 5_000) -> SecretTagger:
    """Train a tagger on the synthetic examples plus at most ``max_examples`` custom snippets.

    ``labelled`` has a short ``text`` and its ``secrets``, each with a ``start`` and an ``end``.
    """
    snippets = labelled.select(sanitized_text().alias("text"), array_compact("secrets"))
    custom_examples = [
        (text, [(secret.start, secret.end) for secret in secrets or ()])
        for text, secrets in sample(snippets, "text", max_examples).collect()
    ]
    return SecretTagger.fit(generate_synthetic_examples() + custom_examples)


def find_secrets(docs: DataFrame, tagger: SecretTagger | None = None) -> DataFrame:
    """Scan each ``text`` in full and add its ``secrets``: ``kind``, ``start``, exclusive ``end``.

    Offsets are in code points. Findings of different kinds may overlap; they are ordered by start,
    then as in ``PATTERNS``, with tagger findings last. A null or empty text has none. Rows are
    independent, so duplicate rows, null ids and other columns pass through. No shuffle is needed.
    """
    tagger = tagger or default_tagger()
    schema = "secrets array<struct<kind: string, start: int, end: int>>"
    return with_arrow_columns(
        docs, sanitized_text(), schema, lambda texts: [_scan(texts, tagger)]
    )


def redact_secrets(
    docs: DataFrame, tagger: SecretTagger | None = None, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace ``find_secrets`` findings with ``mask``, merging overlapping or adjacent spans.

    All rows and columns are preserved. Texts without findings, including nulls, are unchanged.
    """
    tagger = tagger or default_tagger()

    def redact_batch(texts: pa.Array) -> list[list[str | None]]:
        scanned = zip(texts, _scan(texts, tagger))
        return [
            [
                _mask_findings(text.as_py(), findings, mask) if findings else None
                for text, findings in scanned
            ]
        ]

    nested = docs.select(struct("*").alias("row"))
    redacted = with_arrow_columns(
        nested, sanitized_text("row.text"), "redacted string", redact_batch
    )
    updated = col("row").withField("text", coalesce("redacted", "row.text"))
    return redacted.select(updated.alias("row")).select("row.*")


def _scan(texts: pa.Array, tagger: SecretTagger) -> list[list[Finding]]:
    findings: list[list[Finding]] = [[] for _ in range(len(texts))]
    for kind, (pattern, min_len) in PATTERNS.items():
        for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
            matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
            findings[row] += [
                (kind, *match.span()) for match in matches if len(match[1]) >= min_len
            ]
    for row_findings, spans in zip(findings, tagger.find(texts)):
        row_findings += [(TAGGED, *span) for span in spans]
        row_findings.sort(key=lambda finding: finding[1])
    return findings


def _mask_findings(text: str, findings: list[Finding], mask: str) -> str:
    segments, masked_end = [], 0
    for _, start, end in findings:
        if start > masked_end or not segments:
            segments.append(text[masked_end:start])
        masked_end = max(masked_end, end)
    return mask.join([*segments, text[masked_end:]])
