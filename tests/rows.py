"""Builders for small test inputs. All places, incidents and addresses in the tests are synthetic."""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadledger.schema import ARCHIVE_COLUMNS, FEED_FIELDS, FEED_OBJECTS, TABLE_SCHEMAS

Row = dict[str, Any]

CONFLICT = "e - no transitable por conflictos sociales"
DAMAGE = "d - no transitable por daño en la vía"
DETOUR = "x - desvío por conflictos"
SLOW = "b - paso lento"


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after 2024-03-01 00:00."""
    return datetime(2024, 3, 1) + timedelta(hours=hours)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Row | Sequence]
) -> DataFrame:
    """Create a DataFrame from ``rows``, where ``schema`` is a table name or a DDL string."""
    arrow_table, spark_schema = _to_arrow(schema, rows)
    return spark.createDataFrame(arrow_table, spark_schema)


def write_parquet(path: Path, schema: str, rows: Iterable[Row]) -> None:
    pq.write_table(_to_arrow(schema, rows)[0], path)


def evaluate_expression(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate ``expression`` on a column ``x`` containing ``values`` and return the results."""
    return [
        result
        for (result,) in create_df(spark, f"x {data_type}", [(x,) for x in values])
        .select(expression)
        .collect()
    ]


def make_incident(
    row_id: int, start: datetime | None, end: datetime | None = None, **overrides: Any
) -> Row:
    """Build an incident archive row."""
    defaults = {
        "fecha_consulta": start or at(0),
        "latitud": -17.5,
        "longitud": -65.5,
        "estado": SLOW,
        "seccion": "a - b",
    }
    return {
        "row_id": row_id,
        **dict.fromkeys(ARCHIVE_COLUMNS),
        **defaults,
        "fecha_reporte": start,
        "fecha_fin": end,
        **overrides,
    }


def make_record(
    record_id: int,
    poll_ts: datetime,
    start: datetime | str | None,
    latitude: Any = "-17.5",
    **overrides: Any,
) -> Row:
    """Build a feed record with valid defaults."""
    return {
        "record_id": record_id,
        "poll_ts": poll_ts,
        "landed_at": landing_time(poll_ts),
        "fecha_registro_hora": str(start) if isinstance(start, datetime) else start,
        "latitud_inicio_seccion": latitude,
        "longitud_inicio_seccion": "-65.5",
        "inicio_seccion": "A",
        "fin_seccion": "B",
        "descr_sector": None,
        **{
            name: dict.fromkeys(nested_fields, "Dato")
            for name, nested_fields in FEED_OBJECTS.items()
        },
        "estado": make_status(SLOW),
        **overrides,
    }


def make_status(status: str) -> Row:
    """Convert an archive status string to the feed's status object."""
    return dict(zip(FEED_OBJECTS["estado"], status.upper().split(" - ")))


def landing_time(local_ts: datetime) -> datetime:
    """Return the UTC timestamp one minute after the given local (UTC-4) time."""
    return (local_ts + timedelta(hours=4, minutes=1)).replace(tzinfo=UTC)


def make_payload_body(records: Iterable[Row]) -> str:
    return json.dumps([{name: row[name] for name in FEED_FIELDS} for row in records])


def make_payload(
    payload_id: int,
    poll_ts: datetime,
    body: Iterable[Row] | str | None,
    **overrides: Any,
) -> Row:
    """Build an ingested HTTP response row from feed records or raw body text."""
    body_text = (
        body if body is None or isinstance(body, str) else make_payload_body(body)
    )
    return {
        "payload_id": payload_id,
        "poll_ts": poll_ts,
        "landed_at": landing_time(poll_ts),
        "http_status": 200,
        "body": body_text,
        **overrides,
    }


def to_csv_line(row: Row) -> str:
    """Serialize an archive row with Python's csv module, omitting the line terminator."""

    def format_value(value: Any) -> str:
        if isinstance(value, datetime):
            return value.isoformat(" ", "seconds")
        return (
            ""
            if value is None or value != value
            else f"{value:.5f}" if isinstance(value, float) else value
        )

    buffer = io.StringIO()
    csv.writer(buffer).writerow(format_value(row[name]) for name in ARCHIVE_COLUMNS)
    return buffer.getvalue().removesuffix("\r\n")


def make_popup(
    highlighted_fields: Iterable[tuple[str, Any]],
    latitude: Any = "-17.5",
    longitude: Any = "-65.5",
) -> str:
    """Build one ``bindPopup`` line of a map page."""
    fields_html = "".join(
        f'<b style="color: #f5b041">{label}</b> {value}<br>'
        for label, value in highlighted_fields
    )
    coordinates_html = f"<b>Latitud:</b> {latitude}<br><b>Longitud:</b> {longitude}<br>"
    return f"""m.bindPopup('<img alt="" src="a.png">{fields_html}' + '{coordinates_html}');"""


def read_part_files(directory: str) -> list[str]:
    """Return the text of each part file in ``directory``, sorted by file name."""
    return [
        part.read_bytes().decode() for part in sorted(Path(directory).glob("part-*"))
    ]


def _to_arrow(
    schema: str, rows: Iterable[Row | Sequence]
) -> tuple[pa.Table, StructType]:
    spark_schema = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema)), spark_schema
