"""Tests for HTML extraction. The pages are synthetic, and much of their markup is deliberately malformed."""

from __future__ import annotations

import random
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, TreeBuilder

import pytest

from roadledger.sources import popups, web_pages
from roadledger.sources.tables import read_table
from tests.rows import at, create_df, make_popup


def create_map_page_df(spark, html: str):
    return create_df(spark, "map_pages", [(1, at(2), "u", html)])


def create_listing_df(spark, html: str, layout: str = "narrow"):
    return create_df(spark, "proxy_listings", [(1, 1, layout, html)])


def extract_popup_fields(spark, html: str) -> list[dict]:
    return [
        row.fields
        for row in popups.with_label_values(
            popups.extract_fragments(create_map_page_df(spark, html))
        ).collect()
    ]


class ReferenceHtmlParser(HTMLParser):
    """Reference parser built on the standard library. Requires all non-void elements to be closed."""

    VOID = ("br", "img", "input", "meta")

    def parse(self, html: str) -> Element:
        self.builder = TreeBuilder()
        self.feed(f"<root>{html}</root>")
        return self.builder.close()

    def handle_starttag(self, tag, attributes):
        self.builder.start(tag, dict(attributes))
        if tag in self.VOID:
            self.builder.end(tag)

    def handle_endtag(self, tag):
        if tag not in self.VOID:
            self.builder.end(tag)

    def handle_data(self, text):
        self.builder.data(text)


def test_random_popup_fields_match_reference_parser(spark):
    rng = random.Random(1)
    text_fragments = [
        "A",
        "b:",
        " ",
        "\t",
        "1 < 2",
        "3 > 2",
        "&lt;b&gt;",
        "&Ntilde;",
        "&#58;",
        "&nbsp;",
        "& ",
        '"',
        "=",
        "🚧¤",
    ]
    styles = [
        "",
        ' style="color: #f5b041"',
        " id=x STYLE='a;color: #f5b041'",
        ' title="style=color: #f5b041 >"',
    ]
    noise_tags = ["", "<br>", "<br/>", "<big>no</big>", '<a title="<b>">no</a>']

    def random_text() -> str:
        return "".join(rng.choices(text_fragments, k=rng.randint(0, 3)))

    def random_element() -> str:
        label = rng.choice([random_text(), f"{random_text()}<i>{random_text()}</i>"])
        return f"<{rng.choice('bB')}{rng.choice(styles)}>{label}</b>{random_text()}{rng.choice(noise_tags)}"

    def parse_expected_fields(markup: str) -> dict:
        bold_tags = list(ReferenceHtmlParser().parse(markup).iter("b"))
        label_tags = [
            tag
            for i, tag in enumerate(bold_tags)
            if i >= len(bold_tags) - 2 or popups.HIGHLIGHT_STYLE in tag.get("style", "")
        ]
        labels = [
            "".join(tag.itertext()).translate({ord(" "): "_", ord(":"): None})
            for tag in label_tags
        ]
        return {
            label.strip().lower(): (tag.tail or "").strip().lower()
            for label, tag in zip(labels, label_tags)
        }

    markups = [
        "".join(random_element() for _ in range(rng.randint(0, 6))) for _ in range(400)
    ]
    page = "\n".join(f'{popups.POPUP_OPENING}"a">{markup}' for markup in markups)
    assert extract_popup_fields(spark, page) == list(
        map(parse_expected_fields, markups)
    )


def test_extracts_only_highlighted_and_last_two_labels(spark):
    line = make_popup([("Fecha Reporte:", "2024-03-01 06:00:00<br><b>Nota:</b> x")])
    assert extract_popup_fields(
        spark, f"{line}\n{make_popup([('Video:', 'youtube')])}"
    ) == [
        {
            "fecha_reporte": "2024-03-01 06:00:00",
            "latitud": "-17.5",
            "longitud": "-65.5",
        }
    ]


def test_label_extraction_handles_string_concatenation_nested_tags_and_both_quote_styles(
    spark,
):
    markup = (
        """<B title="a>b" STYLE='x; color: #f5' + 'b041'>Cli<i>ma</i>:</B >1 < 2 &lt;br&gt;<br>"""
        """<b data-style="color: #f5b041">No:</b> no<a title="<b>">x</a>"""
        """<b style="color: #f5b041">A:</b> first<b>A:</b> LAST <b>Z:</b>"""
    )
    assert extract_popup_fields(
        spark, f""".bindPopup('<img alt="" src="a">{markup}"""
    ) == [{"clima": "1 < 2 <br>", "a": "last", "z": ""}]


def test_long_popup_is_not_truncated(spark):
    (fields,) = extract_popup_fields(
        spark,
        make_popup([("Sector:", "km &amp; " * 50_000)] + [("Ruta:", "r")] * 2_000),
    )
    assert fields["sector"] == ("km & " * 50_000).strip()
    assert fields["longitud"] == "-65.5"


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<b>Clima:</b> sol <i>y</i>\n nubes<br>otro",
            [("Clima:", "sol y nubes", True)],
        ),
        ("<p><b>Aviso<br><p>cerrado</p><p>otro</p>", [("Aviso", "cerrado", False)]),
        ("<b><i>Ruta</b> 7</i> norte", [("Ruta", "7 norte", True)]),
        ("<b>Uno<b>Dos</b>2", [("Uno", "", False), ("Dos", "2", True)]),
        ("<li><b>Km</li><li>3</b> &amp; 4</li>", [("Km", "3 & 4", False)]),
        (
            "<script>'<b>no'</script><body><b>Cortado <a href='x",
            [("Cortado", "", False)],
        ),
    ],
)
def test_extracts_labels_from_malformed_html(spark, html, expected):
    labels_df = web_pages.extract_labels(create_df(spark, "pages", [(1, "u", html)]))
    assert labels_df.select("label", "value", "closed").collect() == expected


def test_extracts_every_bold_tag_from_sample_pages(spark, data_dir):
    pages_df = read_table(spark, str(data_dir / "sf0.01" / "pages.parquet"), "pages")
    labels = web_pages.extract_labels(pages_df).collect()
    assert len(labels) == sum(page.html.count("<b>") for page in pages_df.collect())
    assert all(row.label and "<" not in row.label for row in labels)
