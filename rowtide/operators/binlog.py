"""Decode, encode and convert a database's change log of Debezium-style JSON envelopes.

An *event* is a JSON object in which ``source`` is an object and ``before`` and ``after`` are each
an object, null or absent; any other row is *malformed*. A *row event* reads, creates, updates or
deletes a row of a named table and has that row's *image*: ``before`` for a delete, else ``after``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    equal_null,
    expr,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    map_filter,
    named_struct,
    struct,
    to_json,
    try_element_at,
    try_parse_json,
    when,
)
from pyspark.sql.types import DataType, StructType

from rowtide.functions.json_text import (
    STRING_MAP,
    to_compact_json,
    string_schema,
    get_variant_fields,
    with_parsed_json,
)
from rowtide.functions.payloads import diff_payload
from rowtide.functions.times import epoch_millis, epoch_seconds, floor_div
from rowtide.functions.values import parse_long, parse_columns
from rowtide.operators.envelopes import change_envelope
from rowtide.operators.keyed import latest
from rowtide.operators.rejects import build_rejected_column
from rowtide.schemas import EVENT_ORDER, LOG_COLUMNS

# Maps each log operation to its change type; "r" is a snapshot read.
CHANGE_TYPE_OF_OP = {
    "c": "insert",
    "u": "update",
    "d": "delete",
    "r": "bootstrap-insert",
}

_SOURCE_SCHEMA = string_schema(
    "db", "table", "server_id", "file", "pos", "row", "ts_ms"
)
_HEADER_SCHEMA = string_schema("op", "ts_ms").add("source", _SOURCE_SCHEMA)


@dataclass(frozen=True)
class SnapshotSource:
    """A snapshot's source table and the log reader that its events are attributed to."""

    database: str
    table: str
    reader_name: str
    reader_version: str
    key: str = "id"


def decode_events(
    log: DataFrame, *, before: DataType = STRING_MAP, after: DataType = STRING_MAP
) -> DataFrame:
    """Add a ``malformed`` flag and the event fields (null if malformed) to every log row.

    ``before`` and ``after`` are the schemas used to parse the corresponding row images.
    """
    payload_schema = StructType().add("before", before).add("after", after)
    return (
        with_parsed_json(log, "_event", "envelope", payload_schema, _HEADER_SCHEMA)
        .withColumn("_event", expr("if(_event.source IS NULL, NULL, _event)"))
        .withColumns(
            {
                "malformed": expr("_event IS NULL"),
                "op": expr("_event.op"),
                "source_db": expr("_event.source.db"),
                "source_table": expr("_event.source.table"),
                "server_id": parse_long("_event.source.server_id"),
                "log_file": expr("_event.source.file"),
                "log_pos": parse_long("_event.source.pos"),
                "log_row": parse_long("_event.source.row"),
                "changed_ms": parse_long("_event.source.ts_ms"),
                "captured_ms": parse_long("_event.ts_ms"),
                "before": expr("_event.before"),
                "after": expr("_event.after"),
            }
        )
        .drop("_event")
    )


def without_repeats(log: DataFrame) -> DataFrame:
    """Deduplicate by ``event_no``, as a restarted reader replays events with the same number."""
    return log.dropDuplicates(["event_no"])


def row_image() -> Column:
    """Return a decoded row event's image. ``before`` and ``after`` must have the same schema."""
    return expr("if(op = 'd', before, after)")


def is_row_event(database: str, table: str | None = None) -> Column:
    """Return whether a decoded event is a row event for ``database`` and, if given, ``table``."""
    has_row = expr("""source_table IS NOT NULL AND
        CASE WHEN op = 'd' THEN before IS NOT NULL
             WHEN op IN ('r', 'c', 'u') THEN after IS NOT NULL
             ELSE false END""")
    condition = equal_null("source_db", lit(database)) & has_row
    return (
        condition
        if table is None
        else equal_null("source_table", lit(table)) & condition
    )


def is_live_event(database: str) -> Column:
    """Return whether a decoded event belongs to ``database`` and is not a snapshot read."""
    return equal_null("source_db", lit(database)) & expr("op IS DISTINCT FROM 'r'")


def as_changes(events: DataFrame, data: Column | None = None) -> DataFrame:
    """Add the change topic's ``change_type``, ``ts`` and ``data`` columns to decoded row events.

    ``data`` defaults to the event's row image.
    """
    change_types = create_map(
        *(lit(item) for pair in CHANGE_TYPE_OF_OP.items() for item in pair)
    )
    return events.withColumns(
        {
            "change_type": try_element_at(change_types, "op"),
            "ts": floor_div("changed_ms", 1000),
            "data": row_image() if data is None else data,
        }
    )


def to_change_envelopes(log: DataFrame, database: str) -> DataFrame:
    """Convert a log into change topic envelopes, preserving the values' JSON types.

    For a row event, ``value`` is the envelope; ``old`` holds the previous values of updated fields.
    Its ``msg_key`` contains the database, table and id, so that a broker keeps a row's changes in
    one partition. Any other row keeps its raw text as ``value`` and gets the ``reason`` it could
    not be converted.
    """
    reason = (
        when(col("malformed"), "malformed")
        .when(~equal_null("source_db", lit(database)), "other_database")
        .when(~is_row_event(database), "no_row")
    )
    events = as_changes(decode_events(log)).withColumns(
        {
            "reason": reason,
            "old": when(expr("op = 'u'"), diff_payload(col("before"), col("after"))),
            "original": try_parse_json("envelope"),
        }
    )
    before = get_variant_fields("original", "$.before")
    after = get_variant_fields("original", "$.after")
    old_values = map_filter(before, lambda name, _: map_contains_key("old", name))
    typed_envelope = change_envelope(
        when(expr("op = 'd'"), before).otherwise(after),
        when(isnotnull("old"), old_values),
    )
    # The variant parser rejects non-strict JSON, such as duplicate keys; fall back to strings.
    value = (
        when(isnotnull("reason"), col("envelope"))
        .when(isnotnull("original"), typed_envelope)
        .otherwise(change_envelope(col("data"), col("old")))
    )
    key_struct = expr(
        "struct(source_db AS database, source_table AS table, data.id AS `pk.id`)"
    )
    key = when(isnull("reason"), to_json(key_struct, {"ignoreNullFields": "true"}))
    return events.select(
        "event_no", key.alias("msg_key"), value.alias("value"), "reason"
    )


def deduplicate_snapshot(snapshot: DataFrame, key: str = "id") -> DataFrame:
    """Return the latest row per key, as a snapshot read in chunks may contain duplicate keys."""
    return latest(snapshot, [key], ["read_at"])


def row_schema(snapshot: DataFrame) -> StructType:
    """Return the source table's schema: every snapshot column except ``read_at``."""
    return StructType([field for field in snapshot.schema if field.name != "read_at"])


def snapshot_envelope(
    columns: Sequence[str], snapshot_source: SnapshotSource
) -> Column:
    """Encode a snapshot row as the envelope that a log reader emits for a snapshot read."""
    read_ms = epoch_millis("read_at")
    # A snapshot read has no log position, so its position fields are blank.
    source = _object(
        version=snapshot_source.reader_version,
        connector="mysql",
        name=snapshot_source.reader_name,
        ts_ms=read_ms,
        snapshot="false",
        db=snapshot_source.database,
        sequence=None,
        table=snapshot_source.table,
        server_id=0,
        gtid=None,
        file="",
        pos=0,
        row=0,
        thread=None,
        query=None,
    )
    row = struct(*columns)
    return to_compact_json(
        _object(
            before=None,
            after=row,
            source=source,
            op="r",
            ts_ms=read_ms,
            transaction=None,
        )
    )


def snapshot_versions(snapshot: DataFrame, key: str) -> DataFrame:
    """Convert a snapshot to row versions, superseded by events in or after their read second."""
    return deduplicate_snapshot(snapshot, key).select(
        *row_schema(snapshot).names,
        expr("false AS deleted"),
        (epoch_seconds("read_at") * 1000).alias("changed_ms"),
        expr("bigint(NULL) AS event_no"),
    )


def event_versions(
    log: DataFrame, database: str, table: str, schema: StructType, key: str
) -> DataFrame:
    """Convert one table's row events to typed row versions, marking invalid rows as rejected."""
    raw_schema = string_schema(*schema.names)
    events = (
        decode_events(log, before=raw_schema, after=raw_schema)
        .where(col("malformed") | is_row_event(database, table))
        .withColumn("image", row_image())
        .withColumn("row", struct(*parse_columns("image", schema)))
    )
    reason = (
        when(col("malformed"), "malformed")
        .when(isnull("changed_ms"), "no_time")
        .when(isnull(col("row")[key]), "no_key")
    )
    deleted = expr("op = 'd' AS deleted")
    return events.select(
        "row.*", deleted, *EVENT_ORDER, build_rejected_column(reason, LOG_COLUMNS)
    )


def _object(**fields: Column | str | int | None) -> Column:
    return named_struct(*(lit(item) for pair in fields.items() for item in pair))
