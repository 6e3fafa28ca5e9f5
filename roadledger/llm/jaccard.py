"""An exact Jaccard self-join on word shingles, using vertical partitioning (Rong et al., ICDE 2017).

Shingles are ordered globally, rarest first, and that order is range-partitioned into fragments of equal weight.
This splits each text's shingle set into segments. The overlap of two texts is computed per fragment, and the
partial overlaps are summed per pair.

Only candidate pairs are verified. Identical texts are deduplicated, and the rest are pruned by prefix filtering
and exact upper bounds on their overlap. A link is a pair that meets the similarity threshold. ``jaccard_join``
verifies all candidates and returns every link.

When only connected components are needed, pairs that are already connected can be skipped. Each text is first
compared with one leader and then, while many comparisons remain, with its best sampled candidate. This connects a
large group of near duplicates with a few pairs per member. A final pass verifies every remaining cross-group
candidate, so the earlier passes affect only performance.
"""

from __future__ import annotations

from bisect import bisect_right
from fractions import Fraction
from itertools import accumulate, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from roadledger.llm.census import BLOCK_BYTES, process_with_global_counts
from roadledger.llm.columns import (
    wrap_rows,
    ceil_div,
    composite_digest,
    text_digest,
    unwrap_rows,
)
from roadledger.llm.shingles import BITMAP_WORDS, HASH_BITS, ShingleProcessor
from roadledger.llm.tiles import TILE_COLUMNS, assign_join_tiles
from roadledger.operators.components import connected_components
from roadledger.operators.hints import broadcast_if_small
from roadledger.operators.keys import with_group_totals
from roadledger.session import checkpoint, checkpoint_and_release

SHINGLE_WORDS = 5
THRESHOLD = 0.8
N_FRAGMENTS = 8
TILE_ROWS = 512

# Keep sampling candidates while comparisons per row exceed _CROWDED and the match rate is at least _WORTHWHILE_SHARE.
_CROWDED = 32
_WORTHWHILE_SHARE = 0.1


class Join(NamedTuple):
    """The result of a Jaccard self-join. Rows with identical text form one class, keyed by the text's ``digest``.

    ``members`` has each row's ``doc_id``, ``digest`` and ``n_shingles``. ``pairs`` has one row per link between two
    classes, with its ``overlap`` and ``similarity``. A class is identified by its smallest id and its digest:
    ``doc_id_a`` and ``digest_a`` for the class that sorts first (null ids last), and the ``b`` columns for the other.
    """

    members: DataFrame
    pairs: DataFrame


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    n_fragments: int = N_FRAGMENTS,
    block_bytes: int = BLOCK_BYTES,
    tile_rows: int = TILE_ROWS,
) -> Join:
    """Return all links between distinct texts. See ``find_near_duplicate_groups`` for matching rules and edge cases.

    Exact duplicates belong to one class and are never expanded into pairs. Near duplicates link pairwise, so a
    large group produces many pairs, which are generated with a tiled join.
    """
    exact_threshold = _validate_threshold(threshold, shingle_words, n_fragments)
    rows, sets = _build_shingle_sets(docs, shingle_words, exact_threshold, block_bytes)
    linkable = sets.filter(F.size("shared") > 0)
    cross_group, _ = _find_cross_group_prefixes(
        _explode_prefixes(linkable, exact_threshold).withColumn(
            "component", col("node")
        )
    )
    candidates = _cross_group_candidate_pairs(cross_group, exact_threshold, tile_rows)
    links, _ = _linked(
        candidates, linkable, _compute_pivots(linkable, n_fragments), exact_threshold
    )

    members = checkpoint(rows.join(sets.select("digest", "node", "size"), "digest"))
    classes = members.groupBy("node", "digest", "size").agg(
        F.min("doc_id").alias("doc_id")
    )
    classes = checkpoint(
        classes.select(
            "node", struct(col("doc_id").isNull(), "doc_id", "digest", "size")
        )
    )
    class_links = links.join(classes.toDF("a", "class_a"), "a").join(
        classes.toDF("b", "class_b"), "b"
    )
    a = least("class_a", "class_b")
    b = greatest("class_a", "class_b")
    overlap = col("overlap")
    pairs = class_links.select(
        a.doc_id,
        b.doc_id,
        a.digest,
        b.digest,
        overlap,
        overlap / (a.size + b.size - overlap),
    )
    return Join(
        members.select("doc_id", "digest", col("size").alias("n_shingles")),
        pairs.toDF(
            "doc_id_a", "doc_id_b", "digest_a", "digest_b", "overlap", "similarity"
        ),
    )


def count_links(join: Join) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of directly linked rows, including exact duplicates."""
    non_empty = join.members.filter("n_shingles > 0")
    classes = checkpoint(non_empty.groupBy("digest").agg(F.count("*").alias("n_rows")))
    directed_edges = array(
        struct("digest_a", "digest_b"),
        expr("struct(digest_b AS digest_a, digest_a AS digest_b)"),
    )
    neighbors = join.pairs.select(inline(directed_edges)).join(
        classes.toDF("digest_b", "n_rows"), "digest_b"
    )
    row_counts = classes.union(neighbors.select("digest_a", "n_rows"))
    # Spark can split a skewed digest in the join below only if no aggregate shares its shuffle.
    totals = checkpoint(
        row_counts.groupBy("digest").agg((F.sum("n_rows") - 1).alias("n_links"))
    )
    return join.members.join(totals, "digest", "left").select(
        "doc_id", zeroifnull("n_links").alias("n_links")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    n_fragments: int = N_FRAGMENTS,
    block_bytes: int = BLOCK_BYTES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two rows link if the Jaccard similarity of their shingle sets is at least ``threshold``. Only ASCII letters
    are lowercased, and shingles are compared by hash. The last three arguments affect only performance.

    A text shorter than ``shingle_words`` becomes a single shingle. A text that is null or has no words never
    links, even to its duplicates. Each input row produces one output row, including duplicate rows and ids, and a
    null id is never chosen to label a component. Long texts are not truncated, and empty input returns no rows.
    """
    rows = _assign_duplicate_groups(
        docs, shingle_words, threshold, n_fragments, block_bytes, tile_rows
    )
    with_first_id = with_group_totals(rows, ["component"], first_id=F.min("doc_id"))
    component_id = when(col("size") > 0, col("first_id")).otherwise(col("doc_id"))
    return with_first_id.select(
        "doc_id", col("size").alias("n_shingles"), component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by text digest.
    Texts with no words are deduplicated only on id and text together. The texts are shuffled for the final
    filter only if there are too many dropped keys to broadcast, or if a retained row has exact duplicates.
    """
    rows = _assign_duplicate_groups(
        docs, shingle_words, threshold, N_FRAGMENTS, BLOCK_BYTES, TILE_ROWS
    )
    keyed = rows.withColumn("key", composite_digest("doc_id", "digest"))
    first_key = min_by("key", struct(col("doc_id").isNull(), "doc_id", "digest"))
    retained_keys = keyed.groupBy("component", when(col("size") == 0, col("key"))).agg(
        first_key.alias("key")
    )
    key_status = (
        keyed.groupBy("key")
        .count()
        .join(retained_keys.withColumn("stays", lit(True)), "key", "left")
    )
    duplicate_keys = checkpoint_and_release(
        key_status.filter("stays IS NULL OR count > 1")
    )
    n_dropped, n_repeated = duplicate_keys.selectExpr(
        "count_if(stays IS NULL)", "count(stays)"
    ).first()
    dropped_keys = broadcast_if_small(
        duplicate_keys.filter("stays IS NULL").select("key"), n_dropped
    )

    candidates = wrap_rows(docs, key=composite_digest("doc_id", text_digest()))
    deduplicated = candidates.dropDuplicates(["key"]) if n_repeated else candidates
    return unwrap_rows(deduplicated.join(dropped_keys, "key", "left_anti"))


def _assign_duplicate_groups(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    n_fragments: int,
    block_bytes: int,
    tile_rows: int,
) -> DataFrame:
    """Return ``doc_id``, ``digest``, shingle set ``size`` and a ``component`` shared by linked rows and duplicates."""
    exact_threshold = _validate_threshold(threshold, shingle_words, n_fragments)
    rows, sets = _build_shingle_sets(docs, shingle_words, exact_threshold, block_bytes)
    components = _find_components(
        sets.filter(F.size("shared") > 0), exact_threshold, n_fragments, tile_rows
    )
    texts = _with_component_labels(sets.select("digest", "node", "size"), components)
    return checkpoint(
        rows.join(texts, "digest").select("doc_id", "digest", "size", "component")
    )


def _validate_threshold(
    threshold: float, shingle_words: int, n_fragments: int
) -> Fraction:
    if not 0 < threshold <= 1 or min(shingle_words, n_fragments) < 1:
        raise ValueError(
            "threshold must lie in (0, 1], and shingles and fragments must be positive"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def _build_shingle_sets(
    docs: DataFrame, shingle_words: int, threshold: Fraction, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``doc_id`` and ``digest``, and the ``ShingleProcessor`` output for each distinct text."""
    rows = checkpoint(
        docs.select(
            "doc_id",
            text_digest().alias("digest"),
            octet_length("text").alias("n_bytes"),
        )
    )
    n_bytes = rows.agg(F.sum("n_bytes")).first()[0] or 0
    return rows.drop("n_bytes"), process_with_global_counts(
        docs, n_bytes, ShingleProcessor(shingle_words, threshold), block_bytes
    )


def _find_components(
    sets: DataFrame, threshold: Fraction, n_fragments: int, tile_rows: int
) -> DataFrame:
    """Return ``(node, component)`` for each text with at least one link."""
    pivots = _compute_pivots(sets, n_fragments)
    prefixes = _explode_prefixes(sets, threshold)
    links, _ = _linked(
        _pairs_with_leaders(prefixes, threshold), sets, pivots, threshold
    )
    match_rate = 1.0
    for iteration in count():
        components = checkpoint(connected_components(links.drop("overlap")))
        cross_group, _ = _find_cross_group_prefixes(
            _with_component_labels(prefixes, broadcast_if_small(components))
        )
        # Prune prefix rows that cannot reach the threshold even against the smallest text with that shingle.
        eligible = cross_group.filter(
            _meets_threshold(col("rest"), col("size"), col("smallest"), threshold)
        )
        labelled = checkpoint_and_release(
            eligible.select(*prefixes.columns, "component")
        )
        (cross_group, comparisons_per_row), prefixes = _find_cross_group_prefixes(
            labelled
        ), labelled.drop("component")
        if comparisons_per_row <= _CROWDED or match_rate < _WORTHWHILE_SHARE:
            break
        new_links, match_rate = _linked(
            _sample_candidate_pairs(cross_group, threshold, tile_rows, iteration),
            sets,
            pivots,
            threshold,
        )
        links = links.union(new_links)

    if not comparisons_per_row:
        return components
    new_links, match_rate = _linked(
        _cross_group_candidate_pairs(cross_group, threshold, tile_rows),
        sets,
        pivots,
        threshold,
    )
    return (
        connected_components(links.union(new_links).drop("overlap"))
        if match_rate
        else components
    )


def _compute_pivots(sets: DataFrame, n_fragments: int) -> list[int]:
    """Return the first rank of each fragment. The collected histogram has 16 bins for each of at most 128 levels."""
    shift = HASH_BITS - 4
    ranks = sets.select(explode("shared").alias("rank"))
    bins = sorted(ranks.groupBy(shiftright("rank", shift)).count().collect())
    cumulative = list(accumulate(weight for _, weight in bins))
    boundaries = (
        bisect_right(cumulative, cumulative[-1] * fragment // n_fragments)
        for fragment in range(1, n_fragments)
        if bins
    )
    return sorted({0, *(bins[boundary][0] << shift for boundary in boundaries)})


def _linked(
    pairs: DataFrame, sets: DataFrame, pivots: list[int], threshold: Fraction
) -> tuple[DataFrame, float]:
    """Verify candidate pairs. Return those that meet the threshold, with their ``overlap``, and the match rate."""
    pairs = checkpoint_and_release(pairs)
    if not (n_pairs := pairs.count()):
        return pairs.withColumn("overlap", lit(0).cast("long")), 0.0

    def extract_segment(first: int, last: int) -> Column:
        return F.filter("shared", lambda rank: rank.between(first, last))

    def explode_segments(side: str) -> DataFrame:
        candidate_nodes = broadcast_if_small(
            pairs.select(col(side).alias("node")), n_pairs
        )
        segments = array(
            *(
                extract_segment(first, end - 1)
                for first, end in zip(pivots, [*pivots[1:], 1 << 63])
            )
        )
        rows = sets.join(candidate_nodes, "node", "left_semi").select(
            "node", "size", posexplode(segments)
        )
        return rows.filter(F.size("col") > 0).toDF(
            side, f"size_{side}", "fragment", f"segment_{side}"
        )

    partial_overlaps = pairs.join(explode_segments("a"), "a").join(
        explode_segments("b"), ["b", "fragment"]
    )
    overlaps = partial_overlaps.groupBy("a", "b", "size_a", "size_b").agg(
        F.sum(F.size(array_intersect("segment_a", "segment_b"))).alias("overlap")
    )
    links = overlaps.filter(
        _meets_threshold(col("overlap"), col("size_a"), col("size_b"), threshold)
    )
    links = checkpoint_and_release(links.select("a", "b", "overlap"))
    return links, links.count() / n_pairs


def _meets_threshold(
    overlap: Column, size_a: Column, size_b: Column, threshold: Fraction
) -> Column:
    return (
        overlap * threshold.denominator
        >= (size_a + size_b - overlap) * threshold.numerator
    )


def _with_component_labels(texts: DataFrame, components: DataFrame) -> DataFrame:
    return texts.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _explode_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per prefix shingle: any shingle that could be the first a text shares with a linked text.

    If it is the first, ``rest``, the number of shingles from that position on, is an upper bound on the overlap.
    """
    n_shared = F.size("shared").cast("long")
    prefix_length = (
        n_shared
        - ceil_div(col("size") * threshold.numerator, threshold.denominator)
        + 1
    )
    texts = sets.select(
        "node",
        "size",
        "bitmap",
        n_shared.alias("n_shared"),
        F.slice("shared", 1, prefix_length.cast("int")).alias("prefix"),
    )
    exploded = texts.select("*", posexplode("prefix").alias("at", "shingle"))
    return exploded.withColumn("rest", col("n_shared") - col("at")).drop("prefix", "at")


def _pairs_with_leaders(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each text with the highest-priority leader of its prefix shingles, giving at most one pair per text.

    Texts with few unshared shingles are preferred as leaders because they are central to their group.
    """
    n_unshared = least(col("size") - col("n_shared"), lit((1 << 15) - 1))
    prioritized = prefixes.withColumn(
        "lot", shiftleft(n_unshared, 48) + shiftrightunsigned(xxhash64("node"), 16)
    )
    leaders = prioritized.groupBy("shingle").agg(
        *(
            min_by(name, "lot").alias(f"leader_{name}")
            for name in ("node", "size", "lot")
        )
    )
    size = col("size")
    leader_size = col("leader_size")
    # Spark can split a skewed shingle in this join only if no aggregate shares its shuffle.
    return (
        prioritized.join(checkpoint(leaders), "shingle")
        .filter(col("node") != col("leader_node"))
        .filter(
            _meets_threshold(least(size, leader_size), size, leader_size, threshold)
        )
        .groupBy(col("node").alias("a"))
        .agg(min_by("leader_node", "leader_lot").alias("b"))
    )


def _find_cross_group_prefixes(prefixes: DataFrame) -> tuple[DataFrame, float]:
    """Return the prefix rows whose shingle occurs in multiple groups, and the average comparisons needed per row.

    Adds the shingle's ``largest`` group, ``n_texts``, ``n_outside`` (texts outside that group) and ``smallest`` size.
    """
    groups = prefixes.groupBy("shingle", "component").agg(
        F.count("*").alias("n"), F.min("size").alias("smallest")
    )
    shingle_stats = groups.groupBy("shingle").agg(
        max_by("component", "n").alias("largest"),
        F.sum("n").alias("n_texts"),
        (F.sum("n") - F.max("n")).alias("n_outside"),
        F.min("smallest").alias("smallest"),
    )
    cross_group = checkpoint(shingle_stats.filter("n_outside > 0"))
    n_shingles, comparisons_per_row = cross_group.selectExpr(
        "count(*)", "sum(1D * n_outside * n_texts) / sum(n_texts)"
    ).first()
    return (
        prefixes.join(broadcast_if_small(cross_group, n_shingles), "shingle"),
        comparisons_per_row or 0.0,
    )


def _sample_candidate_pairs(
    prefixes: DataFrame, threshold: Fraction, tile_rows: int, seed: int
) -> DataFrame:
    """Return at most one pair per text: its best candidate among about ``tile_rows`` texts sampled per shingle."""
    sampled = prefixes.filter(
        pmod(xxhash64("node", lit(seed)), ceil_div(col("n_texts"), tile_rows)) == 0
    )
    candidates = _join_on_shingles(prefixes, sampled, lit(1), threshold, tile_rows)
    score = col("at_most") / (col("a.size") + col("b.size"))
    return candidates.groupBy("a.node").agg(max_by("b.node", score)).toDF("a", "b")


def _cross_group_candidate_pairs(
    prefixes: DataFrame, threshold: Fraction, tile_rows: int
) -> DataFrame:
    """Return all distinct candidate pairs that could still link two groups."""
    candidates = _join_on_shingles(
        prefixes, prefixes, col("n_texts"), threshold, tile_rows
    )
    canonical = candidates.filter(
        "b.component = b.largest OR a.component < b.component"
    )
    return (
        canonical.select(least("a.node", "b.node"), greatest("a.node", "b.node"))
        .toDF("a", "b")
        .distinct()
    )


def _join_on_shingles(
    prefixes: DataFrame,
    candidates: DataFrame,
    n_candidates: Column,
    threshold: Fraction,
    tile_rows: int,
) -> DataFrame:
    """Join texts ``a`` and ``b`` from different groups on shingle, pruning by the overlap bound ``at_most``.

    ``a`` excludes the shingle's largest group, so that group is never compared with itself. Each differing
    bit between two bitmaps implies a shingle that only one of the texts contains.
    """
    outside_largest = prefixes.filter(col("component") != col("largest"))
    sides = assign_join_tiles(
        outside_largest, col("n_outside"), candidates, n_candidates, "node", tile_rows
    )
    text = struct("node", "component", "size", "n_shared", "rest", "bitmap", "largest")
    left, right = (
        side.select("shingle", *TILE_COLUMNS, text.alias(name))
        for side, name in zip(sides, "ab")
    )
    a, b = col("a"), col("b")
    hamming_distance = sum(
        bit_count(a.bitmap[word].bitwiseXOR(b.bitmap[word]))
        for word in range(BITMAP_WORDS)
    )
    max_overlap = least(
        a.rest, b.rest, shiftright(a.n_shared + b.n_shared - hamming_distance, 1)
    )
    joined = (
        left.join(right, ["shingle", *TILE_COLUMNS])
        .filter(a.component != b.component)
        .withColumn("at_most", max_overlap)
    )
    return joined.filter(_meets_threshold(col("at_most"), a.size, b.size, threshold))
