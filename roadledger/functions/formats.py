"""Strict parsing of CSV records and JSON documents in a string column.

``from_csv`` and ``from_json`` are permissive with malformed input. Malformed records must be detected instead,
because an incident silently dropped from a snapshot would be closed permanently.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    from_json,
    get,
    length,
    lit,
    map_entries,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

# Possessive quantifiers prevent stack overflows in Java's regex matcher on long fields.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_JSON_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
# Group 1 captures everything before the next number outside a string; group 2 captures the number.
_NEXT_JSON_NUMBER = (
    rf'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)({_JSON_NUMBER})(?!\s*+:)'
)
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "suspect",
}

# Randomized to avoid collisions with document content. Never appears in the output.
_SENTINEL = f"value_{uuid.uuid4().hex}"

# Maps a value's first character to its JSON type, after all strings have been prefixed with ``s``.
_JSON_TYPES = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def split_csv_record(line: Column, n_fields: int) -> Column:
    """Split an RFC 4180 record, preserving quotes. Return null unless it has exactly ``n_fields`` valid fields."""
    well_formed = line.rlike(rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD}){{{n_fields - 1}}}\z")
    return when(
        well_formed,
        regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_FIELD}),"), 1),
    )


def count_csv_fields(line: Column) -> Column:
    """Count the fields in an RFC 4180 record. Return null if any field is malformed."""
    separators = regexp_replace(line, r'"[^"]*+"|[^",]++', "")
    return when(
        line.rlike(rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z"), length(separators) + 1
    )


def unquote_csv_field(field: Column) -> Column:
    """Unquote and unescape a field returned by ``split_csv_record``."""
    unquoted = substr(field, lit(2), length(field) - 2)
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def parse_json(document: Column, schema: str) -> Column:
    """Parse a JSON document with ``schema``. Return null if it is truncated, malformed or has trailing content.

    The leaf types in ``schema`` must be strings; numbers keep their original text. An object field that does
    not match its declared type becomes null without affecting the other fields.
    """
    # Spark stops parsing after the first value, so wrap the document in an array followed by a sentinel
    # of the same type. The sentinel is the second element only if the document has no trailing content.
    sentinel_json = json.dumps(
        _build_sentinel_value(DataType.fromDDL(schema)), separators=(",", ":")
    )
    quoted_numbers = regexp_replace(document, _NEXT_JSON_NUMBER, '$1"$2"')
    envelope = concat(
        lit(f'{{"{_SENTINEL}":['), quoted_numbers, lit(f",{sentinel_json}]}}")
    )
    parsed = from_json(
        envelope, f"{_SENTINEL} array<{schema}>, suspect string", _STRICT_JSON
    )
    # Syntax errors and type mismatches both set the corrupt record column; an untyped parse distinguishes them.
    has_valid_syntax = from_json(
        envelope, "map<string,string>", _STRICT_JSON
    ).isNotNull()

    def extract_if_valid(record: Column) -> Column:
        is_complete = (
            to_json(get(record[_SENTINEL], 1), {"ignoreNullFields": "true"})
            == sentinel_json
        )
        return when(
            is_complete & (record["suspect"].isNull() | has_valid_syntax),
            get(record[_SENTINEL], 0),
        )

    # Use a single-element array so the envelope is parsed once rather than on every reference.
    return transform(array(parsed), extract_if_valid)[0]


def json_field_types(array_of_objects: Column) -> Column:
    """Return the ``(field, json_type)`` pairs for each object in a well-formed JSON array.

    Duplicate keys within an object are listed once, with the type of the last value.
    """
    prefixed_json = regexp_replace(array_of_objects, _JSON_STRING, '"s$1"')

    def infer_field_type(entry: Column) -> Column:
        json_type = when(entry["value"].isNull(), "null")
        for prefix, type_name in _JSON_TYPES.items():
            json_type = json_type.when(entry["value"].startswith(prefix), type_name)
        field = substr(entry["key"], lit(2))
        return struct(
            field.alias("field"), json_type.otherwise("number").alias("json_type")
        )

    objects = transform(
        from_json(prefixed_json, "array<map<string,string>>"), map_entries
    )
    return transform(
        objects,
        lambda entries: transform(last_entry_per_key(entries), infer_field_type),
    )


def last_entry_per_key(entries: Column) -> Column:
    """Deduplicate an array of ``(key, value)`` entries, keeping the last entry for each key."""
    reversed_keys = reverse(entries["key"])
    return F.filter(
        entries,
        lambda entry, i: array_position(reversed_keys, entry["key"])
        == size(entries) - i,
    )


def _build_sentinel_value(data_type: DataType) -> list | dict | str:
    """Build a minimal value of ``data_type`` that contains the sentinel."""
    if isinstance(data_type, ArrayType):
        return [_build_sentinel_value(data_type.elementType)]
    if isinstance(data_type, StructType):
        return {data_type[0].name: _build_sentinel_value(data_type[0].dataType)}
    return _SENTINEL
