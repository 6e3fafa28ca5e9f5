"""Mix sources to target weights, in blocks of a fixed number of tokens. A token is a word.

Each source's documents are concatenated and split into blocks. Every output shard samples how many of its
slots each source fills. A source's slots are numbered across shards, mapped through a pseudorandom permutation
of its blocks (a new one per epoch), and joined to the blocks by index. Blocks are therefore sampled without
replacement within each epoch, and the mix depends only on the seed and the documents.

Slot counts are multinomial samples conditioned on the totals of the whole mix. Independent samples would miss
a small source's target by a wide margin, and would oversample a source at its epoch limit half the time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from roadledger.llm.columns import (
    SPACE,
    WORD,
    wrap_rows,
    ceil_div,
    composite_digest,
    floor_div,
    let,
    text_digest,
    unwrap_rows,
    split_words,
)
from roadledger.llm.spreading import assign_buckets
from roadledger.operators.hints import broadcast_if_small
from roadledger.operators.ordering import number_rows, running_totals
from roadledger.session import checkpoint, checkpoint_and_release

BLOCK_TOKENS = 128
SHARD_BLOCKS = 1024

# Maps a source's name and index to its weight. Sources are indexed from 0 in code point order, nulls last.
Weights = Callable[[Column, Column], Column]

_SHUFFLE_ROUNDS = 24
# Chunk sizes for processing long lists of sources, slot indices and shards.
_ROWS_PER_PIECE = 4096
_SHARDS_PER_PIECE = 64


def named_weights(weights: Mapping[str | None, float]) -> Weights:
    """Return a weight function that looks up sources by name. Unlisted sources get weight 0."""

    def get_weight(source: Column, _index: Column) -> Column:
        return coalesce(
            *(when(source.eqNullSafe(name), value) for name, value in weights.items()),
            lit(0),
        )

    return get_weight


def repeating_weights(cycle: Sequence[float]) -> Weights:
    """Return a weight function that repeats ``cycle`` over the sorted sources."""
    return lambda _source, index: lit(list(map(float, cycle)))[
        (index % len(cycle)).cast("int")
    ]


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix. None of its DataFrames contains document text.

    ``sources`` has each source's ``source_size``, ``weight`` and ``target``. ``documents`` has each row's
    ``size`` and ``start`` offset within its source. Each row of ``spans`` places ``n_tokens`` tokens of a
    document, starting from ``first_token``, at ``offset`` in the given ``shard`` and ``slot``.
    ``crowded`` flags skew: some row has too many duplicates for one task.
    """

    sources: DataFrame
    documents: DataFrame
    spans: DataFrame
    crowded: bool


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = BLOCK_TOKENS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total token count, from documents with a ``source`` column.

    Targets are proportional to the weights but capped at ``max_epochs`` times a source's size; the excess is
    redistributed to the other sources by weight. Each source's sample is off target by less than 1.5 blocks.

    Null is treated as its own source. A null or empty text has size 0 and is never sampled, and a long text spans
    multiple blocks. Duplicate rows and rows with null ids all count. Empty input produces an empty mix.
    """
    if share < 0 or min(max_epochs, block_tokens, shard_blocks) < 1:
        raise ValueError(
            "share must not be negative, and epochs, blocks and shards must be positive"
        )
    doc_sizes = checkpoint(
        docs.select(
            "doc_id",
            "source",
            composite_digest("source").alias("source_key"),
            _document_key().alias("doc_key"),
            F.size(split_words()).cast("long").alias("size"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    sources = _with_quotas(
        _with_targets(doc_sizes, weights, share, max_epochs), block_tokens
    )
    n_sources, n_slots = sources.agg(count("*"), F.sum("quota")).first()
    source_lookup = broadcast_if_small(
        sources.select("source_key", "source_no", "n_docs"), n_sources
    )
    documents, is_skewed = _assign_document_offsets(
        doc_sizes.join(source_lookup, "source_key"), seed
    )
    slot_counts = _sample_slot_counts(sources, n_slots or 0, shard_blocks, seed)
    slots = _assign_blocks_to_slots(
        slot_counts,
        broadcast_if_small(sources.select("source_no", "n_blocks"), n_sources),
        seed,
    )
    return MixPlan(
        sources,
        documents,
        slots.join(_explode_blocks(documents, block_tokens), ["source_no", "block"]),
        is_skewed,
    )


def count_sampled_tokens(mix: MixPlan) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``source_size``, ``target`` and tokens ``taken``, including repeats."""
    join_keys = ["doc_key", "start"]
    sampled_counts = mix.spans.groupBy(*join_keys).agg(F.sum("n_tokens").alias("taken"))
    targets = broadcast_if_small(
        mix.sources.select("source_no", "source_size", "target")
    )
    return (
        mix.documents.join(sampled_counts, join_keys, "left")
        .join(targets, "source_no")
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )
    )


def build_mixed_blocks(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Build the mix as training blocks, with the ``source`` and ``tokens`` of each ``shard`` and ``slot``.

    Only the last block of a source can be short.
    """
    span_struct = struct("shard", "slot", "source", "offset", "first_token", "n_tokens")
    doc_spans = mix.spans.groupBy("doc_key", "start").agg(
        collect_list(span_struct).alias("spans")
    )

    def attach_tokens(tokens: Column) -> Column:
        return transform(
            "spans",
            lambda span: span.withField(
                "tokens", F.slice(tokens, span.first_token + 1, span.n_tokens)
            ),
        )

    texts = _deduplicate_by_key(
        docs.select(_document_key().alias("doc_key"), "text"), mix
    )
    parts = texts.join(doc_spans, "doc_key").select(
        inline(let(split_words(), attach_tokens))
    )
    sorted_parts = sort_array(collect_list(struct("offset", "tokens")))
    return parts.groupBy("shard", "slot", "source").agg(
        flatten(sorted_parts["tokens"]).alias("tokens")
    )


def build_mixed_documents(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Build the mix as rows of ``docs``, one per contiguous token range sampled from a document in an epoch.

    A fully sampled document keeps its original text; otherwise ``text`` is the sampled range. All other columns
    are preserved. Rows with the same id, source and text take their other columns from one of those rows.
    """
    token_window = Window.partitionBy("doc_key", "start", "epoch").orderBy(
        "first_token"
    )
    # Gaps and islands: the number of tokens skipped so far is constant within a contiguous range.
    skipped = (
        col("first_token") + col("n_tokens") - F.sum("n_tokens").over(token_window)
    )
    token_ranges = (
        mix.spans.withColumn("skipped", skipped)
        .groupBy("doc_key", "start", "epoch", "size", "skipped")
        .agg(
            struct(
                F.min("first_token").alias("first"), F.sum("n_tokens").alias("n")
            ).alias("one")
        )
        .groupBy("doc_key", "start", "epoch", "size")
        .agg(collect_list("one").alias("stretches"))
    )

    def extract_ranges(tokens: Column) -> Column:
        return transform(
            "stretches",
            lambda span: array_join(F.slice(tokens, span.first + 1, span.n), ""),
        )

    spaced_tokens = regexp_extract_all("row.text", lit(f"{WORD}{SPACE}*"), 0)
    is_fully_sampled = col("stretches")[0].n == col("size")
    texts = when(is_fully_sampled, array("row.text")).otherwise(
        let(spaced_tokens, extract_ranges)
    )
    rows = _deduplicate_by_key(wrap_rows(docs, doc_key=_document_key()), mix).join(
        token_ranges, "doc_key"
    )
    # Clear the full text before exploding to avoid copying a long text once per range.
    excerpts = rows.select(
        col("row").withField("text", lit("")).alias("row"), texts.alias("texts")
    )
    return unwrap_rows(
        excerpts.select("row", explode_outer("texts").alias("stretch")),
        text=col("stretch"),
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``0 .. size - 1`` determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table and supports any size.
    """

    def swap_or_not(position: Column, round_key: Column) -> Column:
        partner = pmod(round_key - position, size)
        return when(
            xxhash64(round_key, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    round_keys = array(
        *(shiftrightunsigned(xxhash64(key, lit(i)), 1) for i in range(_SHUFFLE_ROUNDS))
    )
    return aggregate(round_keys, index.cast("long"), swap_or_not)


def _document_key() -> Column:
    return composite_digest("doc_id", "source", text_digest())


def _deduplicate_by_key(rows: DataFrame, mix: MixPlan) -> DataFrame:
    """Deduplicate on ``doc_key``, checkpointing the result if the mix is skewed.

    Spark can split a skewed join key only if no aggregate shares the join's shuffle.
    """
    deduplicated = rows.dropDuplicates(["doc_key"])
    return checkpoint_and_release(deduplicated) if mix.crowded else deduplicated


def _with_targets(
    doc_sizes: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Compute per-source targets by water-filling: raise the tokens per unit weight until no new source is capped."""
    totals = doc_sizes.groupBy("source", "source_key").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    numbered = number_rows(totals, [asc_nulls_last("source")], "source_no")
    numbered = numbered.withColumn("source_no", col("source_no") - 1)
    sources = numbered.withColumn(
        "weight", weights(col("source"), col("source_no")).cast("double")
    )
    weight = col("weight")
    limit = col("source_size") * max_epochs
    is_invalid = weight.isNull() | ~weight.between(0, 1e300)
    total_tokens, n_invalid = sources.agg(
        F.sum("source_size"), count_if(is_invalid)
    ).first()
    if n_invalid:
        raise ValueError("weights must be finite and not negative")

    scale = 0.0
    while True:
        is_capped = weight * scale >= limit
        capped_tokens, uncapped_weight = sources.agg(
            F.sum(when(is_capped, limit)), F.sum(when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (
                next_scale := (share * total_tokens - (capped_tokens or 0))
                / uncapped_weight
            )
            <= scale
        ):
            return sources.withColumn(
                "target", least(weight * scale, limit.cast("double"))
            )
        scale = next_scale


def _with_quotas(sources: DataFrame, block_tokens: int) -> DataFrame:
    """Add ``n_blocks``, the slot ``quota`` closest to the target, and the running total of the quotas."""
    size = col("source_size")
    target = col("target")
    n_blocks = ceil_div(size, block_tokens)
    epochs = floor(target / greatest(size, lit(1)))
    quota = epochs * n_blocks + F.round((target - epochs * size) / block_tokens).cast(
        "long"
    )
    quotas = sources.withColumns({"n_blocks": n_blocks, "quota": quota})
    chunk = floor_div(col("source_no"), _ROWS_PER_PIECE)
    cumulative = running_totals(
        quotas, [], ["source_no"], chunk, quota_so_far=col("quota")
    )
    return checkpoint(cumulative.select(*quotas.columns, "quota_so_far"))


def _assign_document_offsets(doc_sizes: DataFrame, seed: int) -> tuple[DataFrame, bool]:
    """Return each document's ``start`` offset in its randomly ordered source, and whether duplicates had to be split.

    Running totals for a large source are computed across multiple buckets.
    """
    hashed = doc_sizes.withColumn("draw", xxhash64(lit(seed), "doc_key"))
    bucketed, is_skewed = assign_buckets(
        hashed, "source_no", col("n_docs"), ceil(sqrt("n_docs"))
    )
    cumulative = running_totals(
        bucketed, ["source_no"], ["draw", "doc_key"], col("bucket"), end=col("size")
    )
    start = (col("end") - col("size")).alias("start")
    return (
        checkpoint(
            cumulative.select("doc_id", "source", "source_no", "doc_key", "size", start)
        ),
        is_skewed,
    )


def _explode_blocks(documents: DataFrame, block_tokens: int) -> DataFrame:
    """Explode each document into one row per block that it overlaps."""
    start = col("start")
    end = col("start") + col("size")
    block_indices = sequence(
        floor_div(start, block_tokens), floor_div(end - 1, block_tokens)
    )
    block_start = col("block") * block_tokens
    span_start = greatest(start, block_start)
    return (
        documents.filter("size > 0")
        .withColumn("block", explode(block_indices))
        .withColumns(
            {
                "offset": span_start - block_start,
                "first_token": span_start - start,
                "n_tokens": least(end, block_start + block_tokens) - span_start,
            }
        )
    )


def _sample_slot_counts(
    sources: DataFrame, n_slots: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Randomly assign each source its quota of slots, and return the ``slots`` per source and shard."""
    last_index = col("quota_so_far") - 1
    chunks = sources.filter("quota > 0").withColumn(
        "first",
        explode(
            sequence(
                last_index + 1 - col("quota"),
                last_index,
                lit(_ROWS_PER_PIECE).cast("long"),
            )
        ),
    )
    # Set the partition count explicitly: chunks are tiny until exploded, so Spark would coalesce the partitions.
    repartitioned = chunks.repartition(
        int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions")), "first"
    )
    slot_index = explode(
        sequence("first", least(col("first") + _ROWS_PER_PIECE - 1, last_index))
    )
    assignments = repartitioned.select("source_no", slot_index.alias("ticket")).select(
        "source_no",
        permute_index(col("ticket"), lit(max(n_slots, 1)), lit(seed)).alias("place"),
    )
    shard = floor_div(col("place"), shard_blocks).alias("shard")
    slots = sort_array(collect_list(col("place") % shard_blocks)).alias("slots")
    return checkpoint(assignments.groupBy("source_no", shard).agg(slots))


def _assign_blocks_to_slots(
    slot_counts: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Assign an ``epoch`` and ``block`` to each slot."""
    chunk = floor_div(col("shard"), _SHARDS_PER_PIECE)
    cumulative = running_totals(
        slot_counts, ["source_no"], ["shard"], chunk, n_so_far=F.size("slots")
    )
    slots = cumulative.select(
        "source_no",
        "shard",
        (col("n_so_far") - F.size("slots")).alias("n_before"),
        posexplode("slots").alias("nth", "slot"),
    ).join(sources, "source_no")
    slot_rank = col("n_before") + col("nth")
    n_blocks = col("n_blocks")
    with_epoch = slots.withColumn("epoch", floor_div(slot_rank, n_blocks))
    block = let(
        xxhash64(lit(seed), "source_no", "epoch"),
        lambda key: permute_index(slot_rank % n_blocks, n_blocks, key),
    )
    return checkpoint(
        with_epoch.select("shard", "slot", "source_no", "epoch", block.alias("block"))
    )
