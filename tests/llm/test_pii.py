"""Tests for anchor-based PII detection against reference regexes. All personal data is synthetic."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadledger.llm import pii
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm import brute
from tests.llm.corpus import EDGE_CASE_DOCS, create_docs_df, with_clashing_columns

FINDER = pii.PiiDetector()
TEXT_FRAGMENTS = [*"@..--  +()_%a0159é😀٣\n", "255", "256", "0007", "1.2", "a.b"]
TEXT_FRAGMENTS += ["4111111111111111", "4111 1111 ", "+1 555", "555-0100"]


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_base_kinds_match_reference_regexes(text):
    actual = [span for span in FINDER.spans(text) if span[0] in pii.BASE_KINDS]
    assert actual == brute.spans(text, brute.PII_RULES)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 to a.b+c@mail.example.org.", [("email", "a.b+c@mail.example.org")]),
        ("a@b.example@c.example", [("email", "a@b.example")]),
        ("x@y.z_w@example.org", [("email", "x@y.z"), ("email", "_w@example.org")]),
        ("192.0.2.1.5 and 999.192.0.2.1", [("ip", "192.0.2.1")]),
        ("4111-1111-1111-1111, 4111 1111 1111 1112", [("card", "4111-1111-1111-1111")]),
        ("call +1 (202) 555-0100.", [("phone", "+1 (202) 555-0100")]),
        (
            "+1 (202) 555-0100 4111111111111111",
            [
                ("adjoined_phone", "+1 (202) 555-0100"),
                ("adjoined_card", "4111111111111111"),
            ],
        ),
        (
            "ftp://ann:made-up@host/ https://example.org/a",
            [("url_user", "ann:made-up")],
        ),
        (
            "Phone: (202) 555-0100, saxophone 12345678",
            [("national_phone", "(202) 555-0100")],
        ),
        ("telephone number 2025550100", [("national_phone", "2025550100")]),
        ("Account no. 0012-345678- or account 12", [("account", "0012-345678")]),
        ("SSN: 078-05-1120, ssn 000-05-1120", [("ssn", "078-05-1120")]),
        (
            "IBAN GB82 WEST 1234 5698 7654 32 BIC",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN GB83WEST12345698765432", []),
        (
            "at 12 Old Example Road, not the Long Road or 3 Big Roadsters",
            [("street", "12 Old Example Road")],
        ),
        ("Version 1.2.3 came on 2024-03-01 @ noon, +5 more", []),
    ],
)
def test_span_boundaries(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in FINDER.spans(text)
    ] == expected


@pytest.mark.parametrize(
    "unit", ["1", "1.", "a@", "+1", "1 ", "IBAN", "phone 1", "http://", "A Road"]
)
def test_long_anchor_runs_are_scanned_once(unit):
    assert len(FINDER.spans(unit * 100_000)) <= 25_000


def test_detects_spans_for_every_row_without_shuffle(spark):
    docs = [
        *EDGE_CASE_DOCS,
        (1, f"{EDGE_CASE_DOCS[-1][1]} last@example.org"),
        (2, "192.0.2.1@example.org"),
    ]
    spans_df = pii.find_personal_data(
        with_clashing_columns(create_docs_df(spark, docs))
    )
    rows = [
        (row.doc_id, list(map(tuple, row.spans)), row.start)
        for row in spans_df.collect()
    ]
    assert_same_rows(
        rows,
        [
            (doc_id, brute.spans(text, brute.PII_RULES), "theirs")
            for doc_id, text in docs
        ],
    )
    assert "Exchange" not in get_physical_plan(spans_df)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    input_df = with_clashing_columns(
        create_docs_df(
            spark, [*EDGE_CASE_DOCS, (1, "é 192.0.2.1@example.org, +1 202 555 0100!")]
        )
    )
    redacted_df = pii.redact_personal_data(input_df)
    assert redacted_df.dtypes == input_df.dtypes
    assert_same_rows(
        redacted_df.select("doc_id", "text"),
        [*EDGE_CASE_DOCS, (1, "é [EMAIL], [PHONE]!")],
    )


def test_empty_input_returns_no_rows(spark):
    assert pii.find_personal_data(create_docs_df(spark, [])).collect() == []
    assert pii.redact_personal_data(create_docs_df(spark, [])).collect() == []
