"""Parsing of stored web pages whose HTML may be malformed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode, regexp_replace, trim

from roadledger.functions.markup import recovered_bold_labels, text_of, visible_markup
from roadledger.functions.text import WHITESPACE


def extract_labels(pages_df: DataFrame) -> DataFrame:
    """Return one row per bold element of a page, with its ``pos``, its ``label`` and the ``value`` after it.

    ``closed`` is false where the closing tag was missing or misplaced and the label's end was inferred.
    """
    bold_elements = posexplode(recovered_bold_labels(col("html"))).alias("pos", "bold")
    return (
        pages_df.withColumn("html", visible_markup(col("html")))
        .select("page_id", bold_elements)
        .select(
            "page_id",
            "pos",
            _extract_clean_text(col("bold.label")).alias("label"),
            _extract_clean_text(col("bold.value")).alias("value"),
            col("bold.ending").isin("</b", "</B").alias("closed"),
        )
    )


def _extract_clean_text(html: Column) -> Column:
    return trim(regexp_replace(text_of(html), f"[{WHITESPACE}]++", " "))
