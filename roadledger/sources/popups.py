"""Parse stored map pages, where each incident is a popup containing bold labels and their values."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_sort,
    col,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    struct,
    transform,
    try_element_at,
)

from roadledger.functions.entities import decode_entities
from roadledger.functions.formats import last_entry_per_key
from roadledger.functions.markup import attribute_of, bold_labels, text_of
from roadledger.functions.text import normalize_key, normalize_text
from roadledger.operators.hints import with_columns_no_pushdown
from roadledger.schema import ARCHIVE_COLUMNS, KEY, TEXT_COLUMNS, published_name
from roadledger.sources.sightings import (
    FLAGS,
    Capture,
    coerce_schema,
    add_poll_timestamps,
)

# Map page markup: the popup prefix, the video marker, the JavaScript string concatenation separator, and the
# style of data labels. The last two labels, the coordinates, do not have that style.
POPUP_OPENING = """.bindPopup('<img alt="" src="""
VIDEO_MARKER = "youtube"
JS_CONCAT_SEPARATOR = "' + '"
HIGHLIGHT_STYLE = "color: #f5b041"
PLAIN_LABELS = 2

POPUP_COLUMNS = {column: published_name(column) for column in (*KEY, *TEXT_COLUMNS)}


def popup_calls(html: Column) -> Column:
    """Extract every popup call on a page, including videos, up to the end of its line."""
    return regexp_extract_all(html, lit(re.escape(POPUP_OPENING) + r"[^\n]*"), 0)


def is_incident_popup(call: Column) -> Column:
    """Return whether the popup is an incident rather than a video."""
    return ~call.contains(VIDEO_MARKER)


def extract_fragments(pages: DataFrame, keep_empty_pages: bool = False) -> DataFrame:
    """Explode ``html`` into one row per incident popup, with its markup (``fragment``) and ``pos`` on the page."""
    explode = posexplode_outer if keep_empty_pages else posexplode
    popups = explode(F.filter(popup_calls(col("html")), is_incident_popup)).alias(
        "pos", "fragment"
    )
    return (
        pages.select("*", popups)
        .drop("html")
        .withColumn("fragment", replace("fragment", lit(JS_CONCAT_SEPARATOR)))
    )


def with_label_values(fragments: DataFrame) -> DataFrame:
    """Replace ``fragment`` with ``fields``, a map of normalized label to value. Duplicate labels keep the last value."""

    def is_data_label(bold: Column, index: Column) -> Column:
        return (index >= size("bold") - PLAIN_LABELS) | attribute_of(
            bold["tag"], "style"
        ).contains(HIGHLIGHT_STYLE)

    def to_map_entry(bold: Column) -> Column:
        label = normalize_key(text_of(bold["label"]))
        value = normalize_text(decode_entities(bold["value"]))
        return struct(label.alias("key"), value.alias("value"))

    labels_df = fragments.withColumn("bold", bold_labels(col("fragment")))
    entries_df = labels_df.withColumn(
        "entries", transform(F.filter("bold", is_data_label), to_map_entry)
    )
    fields_df = with_columns_no_pushdown(
        entries_df, fields=map_from_entries(last_entry_per_key(col("entries")))
    )
    return fields_df.drop("fragment", "bold", "entries")


def records_to_columns(records: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Expand the ``fields`` map into one column per label, listing unmapped keys in ``other_labels``."""
    unmapped_labels = array_sort(
        array_except(map_keys("fields"), lit(list(labels.values())))
    )
    values = {
        column: try_element_at("fields", lit(label)) for column, label in labels.items()
    }
    return records.withColumns({**values, "other_labels": unmapped_labels}).drop(
        "fields"
    )


def popup_records(pages: DataFrame, keep_empty_pages: bool = False) -> DataFrame:
    """Return one row per incident popup, with its values as string columns."""
    return records_to_columns(
        with_label_values(extract_fragments(pages, keep_empty_pages)), POPUP_COLUMNS
    )


def decode_pages(pages: DataFrame, time_format: str | None = None) -> DataFrame:
    """Decode map pages into sightings. Only invalid timestamps and coordinates are flagged, not missing labels."""
    typed = coerce_schema(
        add_poll_timestamps(popup_records(pages, keep_empty_pages=True)),
        time_format=time_format,
    )
    default_flags = {
        flag: lit(False) for flag in ("unreadable", "null_description", "null_status")
    }
    flagged = typed.withColumns({"has_record": col("pos").isNotNull(), **default_flags})
    landed_at = lit(None).cast("timestamp_ltz").alias("landed_at")
    return flagged.select("page_id", "pos", landed_at, *ARCHIVE_COLUMNS, *FLAGS)


MAP_PAGES = Capture(
    "map_pages", decode_pages, order=("page_id", "pos"), parses_documents=True
)
