"""Document quality rules, with results stored in a ledger of failure bitmasks.

``build_ledger`` reads each text once, computes its metrics and sets one bit per failed rule. Policies and
ablations are bitwise operations on the stored ledger, so changing a policy never requires rescanning the texts.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count,
    expr,
    get,
    inline,
    least,
    lit,
    raise_error,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from roadledger.llm.columns import (
    WORD,
    wrap_rows,
    let,
    text_digest,
    unwrap_rows,
    text_or_empty,
    split_words,
)
from roadledger.operators.hints import broadcast_if_small, with_columns_no_pushdown

PHRASE_WORDS = 3

# Failure condition per rule. A rule's position is its bit index, so append new rules and never remove any.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
}


def mask_of(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document that fails any ``fatal`` rule, or more than ``tolerated`` of the ``minor`` rules."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        n_minor = bit_count(failures.bitwiseAND(mask_of(self.minor)))
        return (failures.bitwiseAND(mask_of(self.fatal)) == 0) & (
            n_minor <= self.tolerated
        )


BASE_POLICY = QualityPolicy(version=1, fatal=("too_few_words", "repeated_phrases"))
# Valid prose can have repeated lines or long compound words, so either failure alone is tolerated.
PROSE_POLICY = QualityPolicy(
    version=2,
    fatal=(*BASE_POLICY.fatal, "many_symbols", "shouting", "few_letters"),
    minor=("repeated_lines", "odd_word_length"),
    tolerated=1,
)


def build_ledger(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, text ``digest``, metrics, and ``evaluated`` and ``failures`` bitmasks.

    Produces exactly one row per input row, including duplicates and rows with a null id. A null or empty text
    has all-zero metrics and fails ``too_few_words``. The cost is O(n log n) for a text of n words. Persist
    the result before applying policies to it.
    """
    text = text_or_empty()
    tokenized = with_columns_no_pushdown(
        docs.select("doc_id", "text"),
        words=split_words(),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(WORD)),
    )
    word_chars = F.length(array_join("words", ""))
    metrics = {
        "n_words": size("words"),
        "word_chars": word_chars,
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeated_phrases(col("words")),
        "n_lines": size("lines"),
        "n_letters": word_chars - regexp_count(text, lit(r"[^\p{L}\p{M}\s]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
    }
    with_metrics = with_columns_no_pushdown(
        tokenized,
        digest=text_digest(),
        **{name: value.cast("long") for name, value in metrics.items()},
    )
    bits = (
        when(expr(condition), mask_of([rule])).otherwise(0).cast("long")
        for rule, condition in RULES.items()
    )
    evaluated = lit(mask_of(RULES)).cast("long").alias("evaluated")
    return with_metrics.select(
        "doc_id", "digest", *metrics, evaluated, sum(bits).alias("failures")
    )


def apply_policy(ledger: DataFrame, policy: QualityPolicy = PROSE_POLICY) -> DataFrame:
    """Add the policy's pass/fail flag, ``kept``, and its ``policy_version`` to the ledger.

    Rows stored before one of the policy's rules existed raise an error, since an unset bit would count as a pass.
    """
    required = mask_of([*policy.fatal, *policy.minor])
    stale_error = raise_error(f"the ledger predates a rule of policy {policy.version}")
    passed = when(
        col("evaluated").bitwiseAND(required) == required, policy.keeps(col("failures"))
    ).otherwise(stale_error)
    return ledger.withColumns({"kept": passed, "policy_version": lit(policy.version)})


def filter_by_policy(
    docs: DataFrame, ledger: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Drop the rows of ``docs`` whose text fails the policy in the stored ledger, preserving all columns."""
    rejected = (
        apply_policy(ledger, policy).filter("NOT kept").select("digest").distinct()
    )
    return unwrap_rows(
        wrap_rows(docs, digest=text_digest()).join(
            broadcast_if_small(rejected), "digest", "left_anti"
        )
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Compute the effect of removing each rule from a policy. An empty ledger produces no rows.

    ``n_failed`` counts the documents that fail the rule. ``n_regained`` and ``words_regained`` count the rejected
    documents, and their words, that would pass without it. ``implies`` and ``meets`` are the bitwise AND and OR
    of the failing documents' bitmasks; both are null for a rule that never fails.
    """
    mask_counts = ledger.groupBy("failures").agg(
        count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    rules = (
        struct(lit(rule).alias("rule"), lit(mask_of([rule])).cast("long").alias("bit"))
        for rule in RULES
    )
    failures, bit = col("failures"), col("bit")
    failed = failures.bitwiseAND(bit) != 0
    regained = ~policy.keeps(failures) & policy.keeps(
        failures.bitwiseAND(bitwise_not(bit))
    )
    return (
        mask_counts.select("*", inline(array(*rules)))
        .groupBy("rule", "bit")
        .agg(
            F.sum(when(failed, col("n_docs")).otherwise(0)).alias("n_failed"),
            F.sum(when(regained, col("n_docs")).otherwise(0)).alias("n_regained"),
            F.sum(when(regained, col("n_words")).otherwise(0)).alias("words_regained"),
            bit_and(when(failed, failures)).alias("implies"),
            bit_or(when(failed, failures)).alias("meets"),
        )
    )


def _count_words_in_repeated_phrases(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting the n-gram hashes makes duplicates adjacent."""
    starts = sequence(lit(0), size(words) - PHRASE_WORDS)
    hashes = transform(
        starts,
        lambda i: xxhash64(*(words[i + offset] for offset in range(PHRASE_WORDS))),
    )

    def find_duplicate_starts(sorted_phrases: Column) -> Column:
        def is_duplicate(phrase: Column, i: Column) -> Column:
            return (phrase.hash == get(sorted_phrases, i - 1).hash) | (
                phrase.hash == get(sorted_phrases, i + 1).hash
            )

        return sort_array(F.filter(sorted_phrases, is_duplicate).start)

    def count_covered_words(dup_starts: Column) -> Column:
        lengths = transform(
            dup_starts,
            lambda start, i: least(get(dup_starts, i + 1) - start, lit(PHRASE_WORDS)),
        )
        return aggregate(lengths, lit(0), lambda total, length: total + length)

    def count_repeated_words(phrase_hashes: Column) -> Column:
        sorted_phrases = sort_array(
            transform(
                phrase_hashes,
                lambda value, i: struct(value.alias("hash"), i.alias("start")),
            )
        )
        has_duplicates = size(array_distinct(phrase_hashes)) < size(phrase_hashes)
        return when(
            has_duplicates,
            let(let(sorted_phrases, find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    return when(
        size(words) > PHRASE_WORDS, let(hashes, count_repeated_words)
    ).otherwise(0)
