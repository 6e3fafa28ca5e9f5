"""Text cleaning, concatenation and labelling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    substring,
    translate,
    when,
)

# Unicode whitespace plus the four ASCII separators, as a regex character class body and as literal characters.
# The highest code point is U+3000. Spark's built-in trim only removes U+0020.
WHITESPACE = r"\p{IsWhite_Space}\x1c-\x1f"
_WHITESPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Placeholder for nulls in formatted text. Existing archives contain this value, so it must not change.
MISSING_PLACEHOLDER = "None"


def trim(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(_WHITESPACE_CHARACTERS))


def normalize_text(text: Column) -> Column:
    """Lowercase and trim, preserving accents and inner spaces."""
    return trim(lower(text))


def normalize_field(field: Column) -> Column:
    """Like ``normalize_text``, but skip the costly trim if possible. Re-evaluates ``field``, so pass a plain column."""
    last_byte = substring(field.cast("binary"), -1, 1)
    can_skip_trim = field.between("!", "~") & last_byte.between(b"!", b"~")
    return lower(when(can_skip_trim, field).otherwise(trim(field)))


def normalize_key(label: Column) -> Column:
    """Turn a label such as ``Fecha Reporte:`` into a column name. Outer spaces survive as ``_``."""
    return normalize_text(translate(label, " :", "_"))


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def format_template(template: str, *fields: Column) -> Column:
    """Fill each ``{}`` in ``template`` with the next field. The result is never null."""
    prefix, *suffixes = template.split("{}")
    parts = [lit(prefix)] if prefix else []
    for field, suffix in zip(fields, suffixes, strict=True):
        parts.append(coalesce(field.cast("string"), lit(MISSING_PLACEHOLDER)))
        parts += [lit(suffix)] if suffix else []
    return concat(*parts)


def join_labels(first: Column, second: Column) -> Column:
    """Concatenate two labels as ``first - second``, replacing nulls with ``MISSING_PLACEHOLDER``."""
    return format_template("{} - {}", first, second)


def classify_in_set(
    value: Column, members: Sequence[str], match_label: str, default_label: str
) -> Column:
    """Return ``match_label`` for an exact match in ``members``, otherwise ``default_label`` (including for null)."""
    return when(value.isin(*members), match_label).otherwise(default_label)


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
