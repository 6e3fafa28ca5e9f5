"""Detect and redact personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass over a text finds every anchor: at-signs, URL schemes, digits and context keywords.
Parsers run only at those positions, so the cost is one scan regardless of the number of PII kinds. No shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col

from roadledger.llm.columns import wrap_rows, unwrap_rows
from roadledger.llm.pii_parsers import PARSERS, Span

BASE_KINDS = ("email", "ip", "card", "phone")
EXTENDED_KINDS = (
    "adjoined_card",
    "adjoined_phone",
    "url_user",
    "national_phone",
    "account",
    "ssn",
    "iban",
    "street",
)
KINDS = (*BASE_KINDS, *EXTENDED_KINDS)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans``, an array of ``(kind, start, end)`` in code points, sorted by start and then by ``KINDS`` order.

    Spans of the same kind never overlap; spans of different kinds may. Each input row produces one output row
    regardless of its id, and empty input returns no rows. A null or empty text has no spans, and cost is linear
    in text length. An existing ``spans`` column is replaced, and all others are preserved.
    """
    return docs.withColumn("spans", _detect_spans(col("text")))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Null texts, texts without PII and all other
    columns are unchanged.
    """
    rows = wrap_rows(docs, redacted=_redact_text(col("text")))
    return unwrap_rows(rows, text=coalesce("redacted", "row.text"))


class PiiDetector:
    """Detects PII using an Aho-Corasick automaton of all parser anchors, built once per task."""

    def __init__(self) -> None:
        self._anchors = ahocorasick.Automaton()
        for parser_index, parser in enumerate(PARSERS):
            for anchor in parser.anchors:
                self._anchors.add_word(anchor, (parser_index, len(anchor)))
        self._anchors.make_automaton()

    def spans(self, text: str | None) -> list[Span]:
        """Return the PII spans in ``text``, sorted by start and then by ``KINDS`` order."""
        cursors = [0] * len(PARSERS)
        spans = []
        for last_index, (parser_index, length) in self._anchors.iter(text or ""):
            start = last_index + 1 - length
            if start >= cursors[parser_index]:
                cursors[parser_index], matches = PARSERS[parser_index].parse(
                    text, start, last_index + 1, cursors[parser_index]
                )
                spans += matches
        return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _detect_spans(text: Column) -> Column:
    def detect(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        detector = PiiDetector()
        spans_type = pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
        )
        for texts in batches:
            yield pa.array(
                [detector.spans(scalar.as_py()) for scalar in texts], spans_type
            )

    return arrow_udf(detect, "array<struct<kind: string, start: long, end: long>>")(
        text
    )


def _redact_text(text: Column) -> Column:
    """Return the redacted text, or null if no PII was found, to avoid sending unchanged text back to the JVM."""

    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        detector = PiiDetector()
        for texts in batches:
            values = (scalar.as_py() for scalar in texts)
            yield pa.array(
                [_replace(value, detector.spans(value)) for value in values],
                pa.string(),
            )

    return arrow_udf(redact, "string")(text)


def _replace(text: str | None, spans: list[Span]) -> str | None:
    if not spans:
        return None
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
