"""Test column functions against hand-written cases and Python's standard library parsers."""

from __future__ import annotations

import csv
import html
import io
import json
import math
import sys
from datetime import UTC, date, datetime

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, transform

from roadledger.functions import formats, geo, parsing, text, times
from tests.rows import evaluate_expression, create_df

few_large_examples = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def assert_column_results(
    spark, column_fn, cases: dict, data_type: str = "string"
) -> None:
    assert (
        dict(
            zip(
                cases, evaluate_expression(spark, column_fn(col("x")), cases, data_type)
            )
        )
        == cases
    )


def test_trim_matches_python_strip(spark):
    padded = [
        f"{chr(code)}a b{chr(code)}"
        for code in (*range(0x3100), 0xFEFF, sys.maxunicode)
    ]
    assert evaluate_expression(spark, text.trim(col("x")), padded) == [
        value.strip() for value in padded
    ]


def test_normalize_text_and_normalize_field_match_python(spark):
    values = [
        "\t DESVÍO  Norte ",
        "Á\xa0",
        "　x",
        "ΟΔΟΣ ",
        "İ",
        "~",
        "~ ",
        "!",
        "a\x1f",
        "",
        " ",
    ]
    cases = {**{value: value.lower().strip() for value in values}, None: None}
    assert_column_results(spark, text.normalize_text, cases)
    assert_column_results(spark, text.normalize_field, cases)


def test_normalize_key_converts_surrounding_spaces_to_underscores(spark):
    assert_column_results(
        spark,
        text.normalize_key,
        {"Fecha Reporte:": "fecha_reporte", " Sección: ": "_sección_", "\tA:b\n": "ab"},
    )


def test_templates_render_nulls_as_none(spark):
    assert_column_results(
        spark,
        lambda x: text.join_labels(lit("Km 1"), x),
        {None: "Km 1 - None", "": "Km 1 - "},
    )
    assert_column_results(
        spark,
        lambda x: text.format_template("<{}:{}>", x, lit(80)),
        {"%s": "<%s:80>", None: "<None:80>"},
    )


def test_parse_timestamp_is_strict_and_distinguishes_invalid_from_blank(spark):
    timestamp = datetime(2024, 3, 10, 2, 30)
    valid = dict.fromkeys(
        ["2024-03-10 02:30:00", "2024-03-10T02:30:00", "\xa02024-03-10 02:30:00\n"],
        (timestamp, False),
    )
    missing = dict.fromkeys([None, "", "  "], (None, False))
    invalid = [
        "2024",
        "2024-03-10",
        "2024-3-10 02:30:00",
        "2023-02-29 00:00:00",
        "2024-03-10 24:00:00",
        "ayer",
    ]
    invalid += [
        "2024-03-10 02:30:60",
        "2024-03-10 02:30:00.5",
        "2024-03-10 02:30:00Z",
        "0000-01-01 00:00:00",
    ]

    def parse_and_validate(x):
        return struct(
            parsing.parse_timestamp(x),
            parsing.is_invalid_timestamp(x, parsing.parse_timestamp(x)),
        )

    assert_column_results(
        spark,
        parse_and_validate,
        valid | missing | dict.fromkeys(invalid, (None, True)),
    )


def test_parse_double_is_strict_and_distinguishes_invalid_from_blank(spark):
    valid = {
        value: (float(value), False)
        for value in ["-17.5", " +1. ", ".5", "1e-3", " 1E2\xa0", "007"]
    }
    missing = dict.fromkeys([None, "", "  ", "NaN", " nan"], (None, False))
    invalid = dict.fromkeys(
        [
            "-17,5",
            "1.5d",
            "1f",
            "0x1p3",
            "inf",
            "Infinity",
            "1e999",
            "-1e999",
            ".",
            "1 2",
        ],
        (None, True),
    )

    def parse_and_validate(x):
        return struct(
            parsing.parse_double(x),
            parsing.is_invalid_double(x, parsing.parse_double(x)),
        )

    assert_column_results(spark, parse_and_validate, valid | missing | invalid)


def test_round_coordinate_matches_numpy_on_ties(spark):
    ties = [float(f"-17.{digits:05d}5") for digits in range(5_000)]
    assert (
        evaluate_expression(spark, parsing.round_coordinate(col("x")), ties, "double")
        == np.round(ties, 5).tolist()
    )


def test_rounding_never_returns_negative_zero(spark):
    (zero,) = evaluate_expression(
        spark, parsing.round_coordinate(col("x")), [-1e-7], "double"
    )
    assert math.copysign(1, zero) == 1


def test_coordinates_are_formatted_with_five_decimals(spark):
    cases = {
        -17.5: "-17.50000",
        0.0: "0.00000",
        1e-5: "0.00001",
        1e15: "1000000000000000.00000",
        None: None,
    }
    assert_column_results(
        spark, parsing.format_coordinate, {**cases, math.nan: None}, "double"
    )


def test_timestamps_in_session_dst_gap_are_not_shifted(spark):
    x = col("x")
    conversions = struct(
        times.format_timestamp(x),
        times.format_iso(x, "-04:00"),
        times.at_midnight(x),
        times.at_noon(x),
        times.local_to_utc(x, "-04:00"),
        times.whole_seconds_between(times.at_midnight(x), times.at_noon(x)),
        times.month_number_to_date(times.month_number(x)),
    )
    assert evaluate_expression(
        spark, conversions, [datetime(2024, 3, 10, 2, 30, 0, 999_999)], "timestamp_ntz"
    ) == [
        (
            "2024-03-10 02:30:00",
            "2024-03-10T02:30:00-04:00",
            datetime(2024, 3, 10),
            datetime(2024, 3, 10, 12),
            datetime(2024, 3, 10, 6, 30, 0, 999_999),
            12 * 3600,
            date(2024, 3, 1),
        )
    ]


def test_utc_timestamps_convert_to_local_time(spark):
    cases = {
        datetime(2024, 3, 1, 2, 0, 0, 5, tzinfo=UTC): datetime(2024, 2, 29, 22, 0, 0, 5)
    }
    assert_column_results(
        spark, lambda x: times.to_local_time(x, "-04:00"), cases, "timestamp"
    )


def test_whole_seconds_between_floors_positive_and_negative_values(spark):
    cases = {
        datetime(1969, 12, 31, 23, 59, 59, 999_999): -1,
        datetime(1970, 1, 1, 0, 0, 1, 999_999): 1,
    }
    assert_column_results(
        spark,
        lambda x: times.whole_seconds_between(times.timestamp_ntz_lit(times.EPOCH), x),
        cases,
        "timestamp_ntz",
    )


@few_large_examples
@given(
    st.lists(
        st.lists(st.text('a ,"\\\r\nñ🚧', max_size=6), min_size=3, max_size=3),
        min_size=40,
    )
)
def test_csv_records_round_trip_through_python_writer(spark, records):
    def serialize(fields: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    parsed = transform(formats.split_csv_record(col("x"), 3), formats.unquote_csv_field)
    assert evaluate_expression(spark, parsed, map(serialize, records)) == records


def test_malformed_csv_records_are_null(spark):
    lines = [
        "a,b",
        "a,b,c,d",
        'a,b,"c',
        'a,b"x,c',
        'a,"b"x,c',
        'a, "b",c',
        "a,b,c\n",
        "",
    ]
    assert_column_results(
        spark, lambda x: formats.split_csv_record(x, 3), dict.fromkeys(lines)
    )


def test_long_csv_fields_do_not_cause_regex_stack_overflow(spark):
    (length,) = evaluate_expression(
        spark,
        F.length(formats.split_csv_record(col("x"), 2)[1]),
        ['a,"' + 'x""' * 300_000 + '"'],
    )
    assert length == 900_002


def test_json_validation_matches_python(spark):
    # Generate every truncation and single-character deletion of a synthetic document, plus corruptions at each position.
    valid_json = '[{"a": "x\\n\\u00e9", "z": [1.5, {"b": null}], "s": {"a": -2}}, {"s": 3, "a": true}]'
    documents = {valid_json[:end] for end in range(len(valid_json) + 1)}
    documents |= {
        valid_json[:pos] + inserted + valid_json[pos + n_deleted :]
        for pos in range(len(valid_json) + 1)
        for n_deleted in (0, 1)
        for inserted in ["", *"\"',]}\\\t0"]
    }

    def is_array_of_objects(document: str) -> bool:
        try:
            return all(isinstance(element, dict) for element in json.loads(document))
        except ValueError:
            return False

    def is_parseable(x):
        return formats.parse_json(
            x, "array<struct<a string, s struct<a string>>>"
        ).isNotNull()

    assert_column_results(
        spark,
        is_parseable,
        {document: is_array_of_objects(document) for document in documents},
    )


def test_parse_json_rejects_trailing_content(spark):
    # Synthetic, deliberately malformed responses.
    suffixes = [
        ',"error":"timeout"',
        ',"value":[]',
        ',"seal":0',
        ',"seal":0}',
        "}",
        ",[]",
        " []",
        ',"suspect":null',
    ]
    cases = {'[{"a": "x"}]' + suffix: None for suffix in suffixes} | {
        '[{"a": "x"}] \n': [("x",)]
    }
    assert_column_results(
        spark, lambda x: formats.parse_json(x, "array<struct<a string>>"), cases
    )


def test_parse_json_preserves_numeric_literals(spark):
    numbers = [
        "0.0005",
        "12345678.5",
        "-17.50",
        "-0",
        "1e3",
        "123456789012345678901234567890.10",
    ]
    cases = {
        f'{{"z": "\\" 1, \\\\", "n": [1, 2], "a": {number} }}': (number,)
        for number in numbers
    }
    cases |= dict.fromkeys(
        ['{"a": 01}', '{"a": 1.}', '{"a": -}', '{"a": +1}', '{1: 2, "a": 3}']
    )
    assert_column_results(
        spark, lambda x: formats.parse_json(x, "struct<a string>"), cases
    )


def test_custom_timestamp_format_ignores_session_timezone_and_fractional_seconds(spark):
    # These timestamps fall in a DST gap in the session time zone.
    cases = {" 10/03/2024 02:30:00.750 ": datetime(2024, 3, 10, 2, 30)}
    cases |= {"10/03/2024 02:30:05": datetime(2024, 3, 10, 2, 30, 5)}
    cases |= dict.fromkeys(["2024-03-10 02:30:00", "31/02/2024 00:00:00", "", None])
    assert_column_results(
        spark, lambda x: parsing.parse_timestamp(x, "dd/MM/yyyy HH:mm:ss[.SSS]"), cases
    )


def test_json_type_mismatch_does_not_affect_other_fields(spark):
    cases = {
        '{"s": [1, {"a": 2}], "a": -17.25}': ("-17.25", None),
        '{"s": {"a": 1}, "a": null}': (None, ("1",)),
    }
    assert_column_results(
        spark,
        lambda x: formats.parse_json(x, "struct<a string, s struct<a string>>"),
        cases,
    )


def test_json_field_types_distinguishes_quoted_from_unquoted_values(spark):
    document = r'[{"a": 1, "b": "1", "c": "{", "d": {"x": 1, "x": 2}, "e\"": [], "f": false, "g": "", "a": null}]'
    ((fields,),) = evaluate_expression(
        spark, formats.json_field_types(col("x")), [document]
    )
    assert fields == [
        ("b", "string"),
        ("c", "string"),
        ("d", "object"),
        ('e"', "array"),
        ("f", "boolean"),
        ("g", "string"),
        ("a", "null"),
    ]


def test_min_distance_to_box_is_a_tight_lower_bound(spark):
    rng = np.random.default_rng(1)
    points = np.hstack(
        [
            rng.uniform((-23, -70), (-9, -57), (2_000, 2)),
            rng.uniform((-18, -66), (-15, -63), (2_000, 2)),
        ]
    )
    query_point = geo.Point.of("a", "b")
    box_point = geo.Point.of("c", "d")
    lower_bound = geo.min_distance_to_box_m(
        query_point, geo.Point(lit(-18), lit(-66)), geo.Point(lit(-15), lit(-63))
    )
    pairs_df = create_df(
        spark, "a double, b double, c double, d double", points.tolist()
    )
    assert pairs_df.filter(
        geo.distance_m(query_point, box_point) < lower_bound
    ).isEmpty()
    assert not pairs_df.filter(
        geo.distance_m(query_point, box_point) < lower_bound * 1.05
    ).isEmpty()
