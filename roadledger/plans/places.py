"""A gazetteer of incident locations, built by fuzzy matching the free text in ``sector``.

One location can be described in many ways, such as ``km 231, tablero`` and ``sector tablero km 231``.
Descriptions on the same road match if they have the same keywords, ignoring order and accents, or
differ only by a typo in one long word. Numbers must match exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    lower,
    min_by,
    overlay,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    translate,
    try_divide,
    when,
    xxhash64,
)

from roadledger.functions.text import normalize_text
from roadledger.operators.components import with_component
from roadledger.operators.hints import with_columns_no_pushdown
from roadledger.operators.keys import join_on_key, with_group_totals
from roadledger.schema import POSITION, is_position_in_bounds
from roadledger.session import checkpoint

# Placeholders for a missing description, and stop words that carry no location information.
_PLACEHOLDERS = ("n/a", "none", "null", "s/d")
_STOP_WORDS = [
    "a",
    "al",
    "cerca",
    "de",
    "del",
    "el",
    "en",
    "la",
    "las",
    "los",
    "paraje",
    "sector",
    "zona",
]

_ACCENTED, _PLAIN = "áéíóúüñ", "aeiouun"

# Only fuzzy match long words: short ones that differ by a letter, such as "vado" and "lado", are rarely typos.
_FUZZY_WORD_PATTERN = r"\A\p{L}{6,}+\z"


def build_gazetteer(archive: DataFrame) -> DataFrame:
    """Return one row per ``seccion`` and ``sector`` that describes a location, mapped to its canonical place.

    A place is identified by its lowest ``row_id``, named by its most frequent spelling, and located at the
    mean of its valid coordinates.
    """
    descriptions = _distinct_descriptions(archive)
    components = with_component(
        descriptions, col("wording"), checkpoint(_fuzzy_match_edges(descriptions))
    )
    places = with_group_totals(
        components.drop("words"),
        ["component"],
        place_id=F.min("first_row_id"),
        place_name=min_by("sector", struct(-col("n_incidents"), "sector")),
        n_spellings=count("*"),
        place_incidents=F.sum("n_incidents"),
        **{
            name: F.round(try_divide(F.sum(f"sum_{name}"), F.sum("n_placed")), 5).cast(
                "double"
            )
            for name in POSITION
        },
    )
    return places.select(
        "seccion",
        "sector",
        "n_incidents",
        "place_id",
        "place_name",
        "n_spellings",
        "place_incidents",
        *POSITION,
    )


def _extract_keywords(description: Column) -> Column:
    unaccented = regexp_replace(
        translate(lower(description), _ACCENTED, _PLAIN), r"\p{M}", ""
    )
    km_normalized = regexp_replace(unaccented, r"\b(?:km|kilometro)\W*+0*(\d)", "km$1")
    return array_except(
        regexp_extract_all(km_normalized, lit(r"[\p{L}\p{N}]++"), 0), lit(_STOP_WORDS)
    )


def _distinct_descriptions(archive: DataFrame) -> DataFrame:
    """Return the distinct descriptions per section. ``wording`` is a hash of the road and the keyword set."""
    description_stats = (
        archive.filter(~normalize_text(col("sector")).isin(*_PLACEHOLDERS))
        .groupBy("seccion", "sector")
        .agg(
            count("*").alias("n_incidents"),
            F.min("row_id").alias("first_row_id"),
            count_if(is_position_in_bounds()).alias("n_placed"),
            *(
                F.sum(
                    when(is_position_in_bounds(), col(name)).cast("decimal(8,5)")
                ).alias(f"sum_{name}")
                for name in POSITION
            ),
        )
    )
    tokenized = with_columns_no_pushdown(
        description_stats, words=_extract_keywords(col("sector"))
    ).filter(size("words") > 0)
    undirected_section_hash = xxhash64(sort_array(split("seccion", " - ", 2)))
    fingerprint = aggregate(
        "words",
        undirected_section_hash,
        lambda acc, word: acc.bitwiseXOR(xxhash64(word)),
    )
    return checkpoint(tokenized.withColumn("wording", fingerprint))


def _fuzzy_match_edges(descriptions: DataFrame) -> DataFrame:
    """Build edges between descriptions that match after deleting a letter from one word of either or both."""
    word = col("word")
    word_variant = overlay(word, lit(""), col("letter"), lit(1))
    # The last "letter" index is past the end, so it keeps the word intact. XOR swaps a word's hash for its variant's.
    variants = (
        descriptions.select("wording", explode("words").alias("word"))
        .filter(word.rlike(_FUZZY_WORD_PATTERN))
        .distinct()
        .withColumn("letter", explode(sequence(lit(1), length(word) + 1)))
        .select(
            "wording",
            col("wording")
            .bitwiseXOR(xxhash64(word))
            .bitwiseXOR(xxhash64(word_variant))
            .alias("variant"),
        )
    )
    variant_groups = variants.groupBy("variant").agg(
        F.min("wording").alias("centre"), F.max("wording").alias("other")
    )
    edges = join_on_key(
        variants, variant_groups.filter(col("centre") != col("other")), ["variant"]
    )
    return (
        edges.filter(col("wording") != col("centre"))
        .select("centre", "wording")
        .distinct()
    )
