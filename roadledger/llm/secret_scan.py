"""Incremental secret scanning across all document versions, using a ledger to avoid rescans.

Each text is a blob keyed by its SHA-256. The ledger records the rule versions applied to each blob and their
findings. A run scans only the missing (blob, rule version) pairs, whether the blob or the rule is new, and
joins the findings back to every row with that blob. The ledger stores offsets, never the secret values.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    inline,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from roadledger.llm.columns import (
    wrap_rows,
    let,
    text_digest,
    unwrap_rows,
    text_or_empty,
)
from roadledger.operators.hints import MAX_BROADCAST_ROWS
from roadledger.session import checkpoint
from roadledger.sources.store import Store, Version, no_partition


@dataclass(frozen=True)
class SecretRule:
    """Reports the leftmost non-overlapping matches of a Java regex whose capture ``group`` meets ``min_length``.

    The pattern must not match an empty string. ``cue`` is a substring prefilter: texts without it are skipped.
    """

    kind: str
    pattern: str
    cue: str = ""
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """The rule's ledger key. It includes a hash of the definition, so editing the rule rescans every blob."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}", cue="AKIA"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]*PRIVATE KEY-----)?",
        cue="PRIVATE KEY",
    ),
    SecretRule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}", cue="eyJ"
    ),
    SecretRule("bearer", r"Bearer [\w.~+/-]{20,}=*", cue="Bearer "),
    SecretRule("url_password", r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)", cue="://"),
)


def scan_history(
    versions: DataFrame, ledger: Store, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Scan ``versions``, update the ledger, and return the rows with ``text`` replaced by ``blob`` and ``findings``.

    ``versions`` has a ``text`` column plus any identifying columns, such as an id, or a path and a revision.
    ``findings`` is an array of ``(kind, start, end)`` with code point offsets, sorted by start and then by the
    order of ``rules``. A failed run leaves the ledger unchanged.

    Produces exactly one row per input row, including duplicates. A null text is treated as the empty blob,
    which has no findings. Existing ``blob`` and ``findings`` columns are overwritten; others are preserved.
    """
    if len({rule.kind for rule in rules}) < max(len(rules), 1):
        raise ValueError("there must be at least one rule, and only one of each kind")
    blob_refs = checkpoint(versions.withColumn("blob", text_digest()).drop("text"))
    with ledger.commit() as txn:
        pending = checkpoint(_find_unscanned_blobs(blob_refs, txn, rules))
        n_pending = pending.count()
        if n_pending or "findings" not in txn:
            blobs = versions.select(
                text_digest().alias("blob"), text_or_empty().alias("text")
            )
            if "scanned" in txn and n_pending <= MAX_BROADCAST_ROWS:
                # Use a broadcast semi join to keep already scanned texts out of the shuffle.
                blobs = blobs.join(
                    broadcast(pending.select("blob")), "blob", "left_semi"
                )
            findings = _scan_blobs(
                blobs.dropDuplicates(["blob"]).join(pending, "blob"), rules
            )
            txn.write("findings", findings, replacing=no_partition)
            txn.write("scanned", pending, replacing=no_partition)

    # Spark's skew join handling splits a heavily duplicated blob only if no aggregate shares the join's shuffle.
    joined = wrap_rows(blob_refs, blob=col("blob")).join(
        checkpoint(_findings_by_blob(txn, rules)), "blob", "left"
    )
    return unwrap_rows(joined, findings=coalesce("findings", array()))


def _find_unscanned_blobs(
    blob_refs: DataFrame, ledger: Version, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return the blobs not yet scanned with every rule, along with their missing ``rule_versions``."""
    blobs = (
        blob_refs.select("blob")
        .distinct()
        .withColumn("rule_versions", lit([rule.version for rule in rules]))
    )
    if "scanned" not in ledger:
        return blobs
    scanned = (
        ledger.read("scanned")
        .groupBy("blob")
        .agg(flatten(collect_list("rule_versions")).alias("met"))
    )
    missing_versions = array_except("rule_versions", coalesce("met", array())).alias(
        "rule_versions"
    )
    return (
        blobs.join(scanned, "blob", "left")
        .select("blob", missing_versions)
        .filter(size("rule_versions") > 0)
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return one row per finding. Spark's regex extraction gives no offsets, so match and gap lengths are summed."""
    matches = blobs.select("blob", inline(concat(*map(_find_rule_matches, rules))))
    window = (
        Window.partitionBy("blob", "rule_version")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    findings = matches.withColumn(
        "end", F.sum(col("gap") + col("length")).over(window)
    ).filter("accepted")
    return findings.select(
        "blob", "rule_version", (col("end") - col("length")).alias("start"), "end"
    )


def _find_rule_matches(rule: SecretRule) -> Column:
    """Return every match, accepted or not, with its preceding gap; empty if the rule was already run on the blob."""
    text, pattern = col("text"), lit(rule.pattern)

    def to_match_struct(part: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule_version"),
            index.alias("number"),
            length(part.gap).alias("gap"),
            length(part.match).alias("length"),
            (length(part.value) >= rule.min_length).alias("accepted"),
        )

    def add_gaps(matches: Column) -> Column:
        values = (
            regexp_extract_all(text, pattern, rule.group) if rule.group else matches
        )
        parts = arrays_zip(
            F.slice(split(text, pattern), 1, size(matches)), matches, values
        )
        named_parts = parts.cast(
            "array<struct<gap: string, match: string, value: string>>"
        )
        return when(size(matches) > 0, transform(named_parts, to_match_struct))

    needs_scan = array_contains("rule_versions", rule.version) & text.contains(rule.cue)
    return coalesce(
        when(needs_scan, let(regexp_extract_all(text, pattern, 0), add_gaps)), array()
    )


def _findings_by_blob(ledger: Version, rules: Sequence[SecretRule]) -> DataFrame:
    rule_versions = [rule.version for rule in rules]
    kinds = lit([rule.kind for rule in rules])
    rule_index = array_position(lit(rule_versions), col("rule_version")).cast("int") - 1
    sorted_spans = sort_array(
        collect_list(struct("start", rule_index.alias("rule_no"), "end"))
    )
    findings = transform(
        sorted_spans,
        lambda span: struct(
            kinds[span.rule_no].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    current_findings = ledger.read("findings").filter(
        col("rule_version").isin(rule_versions)
    )
    return current_findings.groupBy("blob").agg(findings.alias("findings"))
