"""Tests for secret detection against reference regexes and for incremental scans. All credentials are fake."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from roadledger.llm.secret_scan import BASE_RULES, SecretRule, scan_history
from tests.compare import assert_same_rows
from tests.llm import brute
from tests.llm.corpus import EDGE_CASE_DOCS, create_docs_df, with_clashing_columns

TEXT_FRAGMENTS = [
    *"=:\"'  \né😀g",
    "password",
    "PassWd",
    "secret",
    "toKen",
    "token",
    "API_KEY",
    "apikey",
]
TEXT_FRAGMENTS += ["AKIA", "EXAMPLE0", "0123abcd4567"]
VERSIONS_SCHEMA = "path string, revision int, text string"
LEAK = "token = made-up-value"
OTHER_LEAK = "AKIA" + "EXAMPLE0" * 2


def findings(df, *columns):
    return [
        (*(row[name] for name in columns), list(map(tuple, row.findings)))
        for row in df.collect()
    ]


def count_scanned_pairs(store):
    return sum(
        len(row.rule_versions) for row in store.current().read("scanned").collect()
    )


def test_base_rules_match_reference_regexes(spark, store):
    rng = random.Random(0)
    docs = [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=60))) for doc_id in range(1500)
    ]
    docs += [
        *EDGE_CASE_DOCS,
        (1, f"{EDGE_CASE_DOCS[-1][1]} {LEAK}"),
        (2, f"{LEAK} " * 20_000),
        (3, "token=abc:token=abcdef"),
    ]
    expected = [
        (doc_id, "theirs", brute.spans(text, brute.SECRET_RULES))
        for doc_id, text in docs
    ]
    findings_df = scan_history(
        with_clashing_columns(create_docs_df(spark, docs)), store, BASE_RULES
    )
    assert {span[0] for row in expected for span in row[2]} == set(brute.SECRET_RULES)
    assert_same_rows(findings(findings_df, "doc_id", "start"), expected)


def test_detects_additional_secret_kinds(spark, store):
    secrets = {
        "private_key": "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==\n-----END TEST PRIVATE KEY-----",
        "web_token": "eyJmadeUpHead.madeUpBody.madeUpSeal",
        "bearer": "Bearer made-up-made-up-made-up",
        "url_password": "ann:made-up",
    }
    text = "{private_key} {web_token} {bearer} db://{url_password}@host".format(
        **secrets
    )
    ((spans,),) = findings(scan_history(create_docs_df(spark, [(1, text)]), store))
    assert {kind: text[start:end] for kind, start, end in spans} == secrets


def test_scans_only_new_blobs_and_reports_findings_for_every_path(spark, store):
    initial_rows = [("a", 1, LEAK), ("a", 2, "clean"), ("b", 1, LEAK)]
    scan_history(
        create_docs_df(spark, initial_rows, VERSIONS_SCHEMA), store, BASE_RULES
    )
    assert count_scanned_pairs(store) == 2 * 3

    updated_df = create_docs_df(
        spark, [*initial_rows, ("c", 3, LEAK), ("a", 3, OTHER_LEAK)], VERSIONS_SCHEMA
    )
    actual = findings(scan_history(updated_df, store, BASE_RULES), "path", "revision")
    assign_spans = [("assign", 0, 21)]
    access_spans = [("access", 0, 20)]
    assert_same_rows(
        actual,
        [
            ("a", 1, assign_spans),
            ("a", 2, []),
            ("b", 1, assign_spans),
            ("c", 3, assign_spans),
            ("a", 3, access_spans),
        ],
    )
    assert count_scanned_pairs(store) == 3 * 3

    assert_same_rows(
        findings(scan_history(updated_df, store, BASE_RULES), "path", "revision"),
        actual,
    )
    assert store.numbers() == [1, 2]


def test_reruns_only_modified_rule_and_replaces_its_findings(spark, store):
    docs_df = create_docs_df(spark, [(1, LEAK), (2, OTHER_LEAK)])
    scan_history(docs_df, store, BASE_RULES)
    stricter_rules = (replace(BASE_RULES[0], min_length=30), *BASE_RULES[1:])
    assert_same_rows(
        findings(scan_history(docs_df, store, stricter_rules), "doc_id"),
        [(1, []), (2, [("access", 0, 20)])],
    )
    assert count_scanned_pairs(store) == 2 * 4


def test_failed_run_marks_nothing_as_scanned(spark, store):
    with pytest.raises(PySparkException):
        scan_history(
            create_docs_df(spark, [(1, LEAK)]), store, [SecretRule("broken", "(")]
        )
    assert store.numbers() == []


def test_empty_input_returns_no_rows(spark, store):
    assert scan_history(create_docs_df(spark, []), store).collect() == []
