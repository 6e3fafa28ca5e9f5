"""Tests for quality metrics, failure bitmasks, policies and rule ablations."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from roadledger.llm import quality
from roadledger.llm.quality import QualityPolicy, mask_of
from roadledger.session import checkpoint
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm import brute
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_docs_df,
    generate_text,
    with_clashing_columns,
)

CLEAN_TEXT = generate_text(120, seed=1)
# Synthetic texts with deliberate defects, mapped to the rules each one fails.
QUALITY_CASES = {
    CLEAN_TEXT: (),
    generate_text(49, seed=2): ("too_few_words",),
    generate_text(50, seed=2): (),
    " ".join([generate_text(30, seed=3).replace("\n", " ")] * 3): ("repeated_phrases",),
    CLEAN_TEXT.replace(" ", "# "): ("many_symbols",),
    CLEAN_TEXT.upper(): ("shouting",),
    " ".join(map(str, range(1000, 1100))): ("few_letters",),
    "".join(f"{word}\nrefrain\n" for word in CLEAN_TEXT.split()): ("repeated_lines",),
    " ".join(word * 2 for word in CLEAN_TEXT.split()): ("odd_word_length",),
    "".join(f"{word * 3}\nrefrain\n" for word in CLEAN_TEXT.split()): (
        "repeated_lines",
        "odd_word_length",
    ),
}


def quality_ledger(spark):
    return checkpoint(
        quality.build_ledger(create_docs_df(spark, enumerate(QUALITY_CASES)))
    )


def test_metrics_match_reference_implementation(spark):
    docs = [
        (seed, generate_text(seed, seed, vocabulary=2 + seed % 9))
        for seed in range(120)
    ]
    docs += [
        *EDGE_CASE_DOCS,
        (1, "a a a"),
        (2, "a a a a"),
        (3, "x\n \n \nx\nx \nx\r\n#*$%&|<>!"),
        (4, "ha " * 50_000),
    ]
    ledger_df = quality.build_ledger(with_clashing_columns(create_docs_df(spark, docs)))
    metrics_df = ledger_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_same_rows(
        metrics_df,
        [(doc_id, *brute.compute_quality_metrics(text)) for doc_id, text in docs],
    )
    assert "Exchange" not in get_physical_plan(ledger_df)


def test_each_rule_sets_its_own_bit(spark):
    assert_same_rows(
        quality_ledger(spark).select("doc_id", "failures"),
        enumerate(map(mask_of, QUALITY_CASES.values())),
    )


def test_policies_keep_different_docs_from_same_ledger(spark):
    ledger_df = quality_ledger(spark)

    def get_kept_doc_ids(policy):
        return sorted(
            row.doc_id
            for row in quality.apply_policy(ledger_df, policy).filter("kept").collect()
        )

    assert get_kept_doc_ids(quality.BASE_POLICY) == [0, 2, 4, 5, 6, 7, 8, 9]
    assert get_kept_doc_ids(quality.PROSE_POLICY) == [0, 2, 7, 8]
    assert get_kept_doc_ids(QualityPolicy(3, fatal=tuple(quality.RULES))) == [0, 2]


def test_stale_ledger_fails_only_for_policies_with_unevaluated_rules(spark):
    stale_ledger_df = quality_ledger(spark).withColumn(
        "evaluated", lit(mask_of(quality.BASE_POLICY.fatal))
    )
    assert (
        quality.apply_policy(stale_ledger_df, quality.BASE_POLICY)
        .filter("kept")
        .count()
        == 8
    )
    with pytest.raises(PySparkException, match="predates a rule of policy 2"):
        quality.apply_policy(stale_ledger_df, quality.PROSE_POLICY).collect()


def test_ablations_report_rejections_unique_to_each_rule(spark):
    ablations = {
        row.rule: row
        for row in quality.compute_rule_ablations(quality_ledger(spark)).collect()
    }
    combined_mask = mask_of(["repeated_lines", "odd_word_length"])
    assert ablations["too_few_words"][2:] == (1, 1, 49, 1, 1)
    assert ablations["repeated_lines"][2:] == (
        2,
        1,
        240,
        mask_of(["repeated_lines"]),
        combined_mask,
    )
    assert set(ablations) == set(quality.RULES)


def test_filter_preserves_columns_and_duplicate_rows(spark):
    input_df = with_clashing_columns(
        create_docs_df(
            spark,
            [
                (1, CLEAN_TEXT),
                (1, CLEAN_TEXT),
                (None, CLEAN_TEXT),
                (1, "short"),
                (2, None),
            ],
        )
    )
    filtered_df = quality.filter_by_policy(
        input_df, checkpoint(quality.build_ledger(input_df))
    )
    assert filtered_df.dtypes == input_df.dtypes
    assert_same_rows(
        filtered_df.select("doc_id", "digest"),
        [(1, "theirs"), (1, "theirs"), (None, "theirs")],
    )


def test_filter_with_shuffle_join_hashes_each_text_once(spark, unbroadcast):
    input_df = create_docs_df(
        spark, [(1, CLEAN_TEXT), (2, CLEAN_TEXT), (3, "short"), (4, None)]
    )
    filtered_df = quality.filter_by_policy(
        input_df, checkpoint(quality.build_ledger(input_df))
    )
    assert get_physical_plan(filtered_df).count("sha2(") == 1
    assert_same_rows(filtered_df, [(1, CLEAN_TEXT), (2, CLEAN_TEXT)])


def test_empty_input_returns_empty_ledger(spark):
    ledger_df = quality.build_ledger(create_docs_df(spark, []))
    assert ledger_df.isEmpty() and quality.compute_rule_ablations(ledger_df).isEmpty()
