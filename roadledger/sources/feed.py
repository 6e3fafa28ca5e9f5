"""Read raw JSON feed payloads, parse their nested records and flatten them into sightings."""

from __future__ import annotations

from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    isnull,
    lit,
    posexplode_outer,
    raise_error,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from roadledger.functions.formats import parse_json
from roadledger.functions.text import join_labels, null_to_empty
from roadledger.functions.times import EPOCH, timestamp_ntz_lit, whole_seconds_between
from roadledger.operators.hints import (
    broadcast_if_small,
    built_once,
    with_columns_no_pushdown,
)
from roadledger.operators.keys import join_on_key
from roadledger.schema import (
    ARCHIVE_COLUMNS,
    FEED_FIELDS,
    FEED_OBJECTS,
    FEED_PLAIN_FIELDS,
    FEED_SCHEMA,
    START,
)
from roadledger.session import checkpoint
from roadledger.sources.sightings import (
    RECORD_FAULTS,
    Capture,
    coerce_schema,
    is_invalid,
    reasons,
    add_poll_timestamps,
    verdict,
)

# Maps each archive column that holds a description to the nested feed object it comes from.
_DESCRIBED_BY = {
    "evento": "evento",
    "clima": "clima",
    "horario_de_corte": "horario_corte",
    "tipo_de_carretera": "tipo_carretera",
    "alternativa_de_circulacion_o_desvios": "transitable_con_desvio",
    "restriccion_vehicular": "restriccion_vehicular",
    "trabajos_de_conservacion_vial": "trabajos_conservacion",
}

# Up to this many duplicate ids are pushed down to the scan as an IN filter, which avoids two joins.
_MAX_LISTED_COPIES = 1000

_PAYLOAD_FILE = r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)(?:-(\d{1,8}))?\.json\z"
_PAYLOAD_FILES_PER_POLL = 10**8
_PAYLOAD_LISTING = {"pathGlobFilter": "*.json", "recursiveFileLookup": "true"}


def read_payload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Responses saved as ``20240301T020000.json`` or ``20240301T020000-3.json``, as a payload table.

    The name gives the poll and the place within it. A file of zero bytes is an unreadable response.
    """
    return _read_nonempty_payload_files(spark.read, folder).union(
        empty_payload_files(spark, folder)
    )


def stream_payload_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream payload files. Streams skip zero-byte files, so micro-batches must add ``empty_payload_files``."""
    reader = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
    return _read_nonempty_payload_files(reader, folder)


def empty_payload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return payload rows for zero-byte files, which Spark lists but skips in every scan."""
    scanned = spark.read.format("binaryFile").options(**_PAYLOAD_LISTING).load(folder)
    file_names = pa.array(
        (path.rpartition("/")[2] for path in scanned.inputFiles()), pa.string()
    )
    all_files = spark.createDataFrame(pa.table({"file_name": file_names}))
    empty_files = all_files.join(
        scanned.select("_metadata.file_name"), "file_name", "left_anti"
    )
    return _as_payloads(
        empty_files, col("file_name"), lit(None).cast("timestamp_ltz"), lit("")
    )


def _read_nonempty_payload_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    files = reader.options(**_PAYLOAD_LISTING).text(folder, wholetext=True)
    return _as_payloads(
        files,
        col("_metadata.file_name"),
        col("_metadata.file_modification_time"),
        col("value"),
    )


def _as_payloads(
    files: DataFrame, name: Column, landed_at: Column, body: Column
) -> DataFrame:
    file_name_ts = regexp_replace(name, _PAYLOAD_FILE, "$1-$2-$3 $4:$5:$6").try_cast(
        "timestamp_ntz"
    )
    poll_ts = coalesce(
        file_name_ts, raise_error(concat(lit("no poll time in the file name "), name))
    )
    seq_no = coalesce(regexp_extract(name, _PAYLOAD_FILE, 7).try_cast("long"), lit(0))
    return files.select(
        (
            whole_seconds_between(timestamp_ntz_lit(EPOCH), poll_ts)
            * _PAYLOAD_FILES_PER_POLL
            + seq_no
        ).alias("payload_id"),
        poll_ts.alias("poll_ts"),
        landed_at.alias("landed_at"),
        lit(200).alias("http_status"),
        body.alias("body"),
    )


def deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Deduplicate payloads by ``payload_id``. Duplicates are detected without reading the bodies."""
    key = ["payload_id"]
    duplicate_keys = payloads.groupBy(*key).count().filter("count > 1").select(*key)
    duplicate_ids = [
        payload_id for (payload_id,) in duplicate_keys.take(_MAX_LISTED_COPIES + 1)
    ]
    if not duplicate_ids:
        return payloads
    if len(duplicate_ids) > _MAX_LISTED_COPIES or None in duplicate_ids:
        duplicate_keys = broadcast_if_small(checkpoint(duplicate_keys))
        unique, duplicates = (
            join_on_key(payloads, duplicate_keys, key, how)
            for how in ("left_anti", "left_semi")
        )
    else:
        is_duplicate = f"(payload_id IN ({', '.join(f'{payload_id}L' for payload_id in duplicate_ids)}))"
        unique = payloads.filter(f"{is_duplicate} IS NOT TRUE")
        duplicates = payloads.filter(is_duplicate)
    return unique.unionByName(duplicates.dropDuplicates(key))


def with_records(payloads: DataFrame) -> DataFrame:
    """Add ``records``, which is null unless the request succeeded and the body is a JSON array of objects."""
    parsed = payloads.withColumn(
        "records",
        when(
            col("http_status") == 200,
            parse_json(col("body"), f"array<struct<{FEED_SCHEMA}>>"),
        ),
    )
    return with_columns_no_pushdown(
        parsed, records=when(~exists("records", isnull), col("records"))
    )


def explode_records(parsed_payloads: DataFrame) -> DataFrame:
    """Explode ``with_records`` output to one row per record. A payload without records keeps a row with null ``pos``."""
    exploded = parsed_payloads.select(
        "payload_id",
        "poll_ts",
        "landed_at",
        col("records").isNull().alias("unreadable"),
        posexplode_outer("records").alias("pos", "record"),
    )
    return exploded.select("*", "record.*").drop("record")


def leaf_fields() -> list[Column]:
    """Return the fifteen string fields of a record, including those in nested structs."""
    nested = [
        col(f"{name}.{leaf}")
        for name, leaves in FEED_OBJECTS.items()
        for leaf in leaves
    ]
    return [*map(col, FEED_PLAIN_FIELDS), *nested]


def flatten_records(records: DataFrame, time_format: str | None = None) -> DataFrame:
    """Replace the feed fields with the archive columns and validation flags. Text is not normalized."""
    passthrough = [
        name for name in records.columns if name not in (*FEED_FIELDS, "poll_ts")
    ]
    flat_df = records.select(*passthrough, "poll_ts", *_flat_columns())
    return coerce_schema(add_poll_timestamps(flat_df), time_format=time_format).select(
        *passthrough, *ARCHIVE_COLUMNS, *RECORD_FAULTS
    )


@built_once
def _flat_columns() -> tuple[Column, ...]:
    descriptions = {
        column: col(f"{name}.{FEED_OBJECTS[name][0]}")
        for column, name in _DESCRIBED_BY.items()
    }
    return (
        col("fecha_registro_hora").alias(START),
        col("latitud_inicio_seccion").alias("latitud"),
        col("longitud_inicio_seccion").alias("longitud"),
        join_labels(
            col("estado.codigo_estado"), col("estado.descripcion_estado")
        ).alias("estado"),
        join_labels(col("inicio_seccion"), col("fin_seccion")).alias("seccion"),
        null_to_empty(col("descr_sector")).alias("sector"),
        *(description.alias(column) for column, description in descriptions.items()),
        reduce(
            or_, (description.isNull() for description in descriptions.values())
        ).alias("null_description"),
        col("estado").isNull().alias("null_status"),
    )


def decode_records(records: DataFrame, time_format: str | None = None) -> DataFrame:
    """Decode records already extracted from their payloads into sightings with validation flags."""
    return flatten_records(records, time_format).withColumns(
        {"has_record": lit(True), "unreadable": lit(False)}
    )


def decode_payloads(payloads: DataFrame, time_format: str | None = None) -> DataFrame:
    """Decode raw payloads into sightings with validation flags. Duplicate payloads produce duplicate sightings."""
    return decode_exploded(explode_records(with_records(payloads)), time_format)


def decode_exploded(exploded: DataFrame, time_format: str | None = None) -> DataFrame:
    """Decode the output of ``explode_records`` into sightings with validation flags."""
    has_record = col("pos").isNotNull()
    error_flags = {flag: has_record & col(flag) for flag in RECORD_FAULTS}
    return flatten_records(exploded, time_format).withColumns(
        {"has_record": has_record, **error_flags}
    )


def invalid_records(records: DataFrame) -> DataFrame:
    """Return the records that fail validation, unchanged, with their ``reasons``."""
    return (
        decode_records(records.withColumn("landed", struct("*")))
        .filter(is_invalid())
        .select("landed.*", reasons())
    )


def guard_polls(payloads: DataFrame) -> DataFrame:
    """Return each poll's ``verdict`` and its counts of payloads, unreadable payloads, records and invalid records."""
    # Deduplicate payloads after decoding so that only counts are shuffled, not bodies.
    n_deliveries = count_if(coalesce(col("pos"), lit(0)) == 0)
    per_payload = (
        decode_payloads(payloads)
        .groupBy(col("fecha_consulta").alias("poll_ts"), "payload_id")
        .agg(
            bool_or("unreadable").alias("unreadable"),
            (count("pos") / n_deliveries).cast("long").alias("n_records"),
            (count_if(is_invalid()) / n_deliveries).cast("long").alias("n_invalid"),
        )
    )
    polls = per_payload.groupBy("poll_ts").agg(
        count("*").alias("n_payloads"),
        count_if("unreadable").alias("n_unreadable"),
        F.sum("n_records").alias("n_records"),
        F.sum("n_invalid").alias("n_invalid"),
    )
    return polls.select(
        "*",
        verdict(col("n_unreadable") > 0, col("n_invalid") > 0, col("n_records") > 0),
    )


FEED_RECORDS = Capture(
    "feed_records", decode_records, order=("record_id",), parses_documents=False
)
FEED_PAYLOADS = Capture(
    "feed_payloads", decode_payloads, order=("payload_id", "pos"), parses_documents=True
)
