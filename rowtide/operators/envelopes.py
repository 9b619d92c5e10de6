"""Decode Maxwell-style JSON envelopes from the change topic.

An *envelope* is a JSON object whose ``data`` and ``old`` are each an object, null or absent; any
other message is *malformed*. A *change* is an envelope that inserts, updates or deletes a row of a
named table and has ``data``. All functions support both batch and streaming DataFrames.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, to_json, when
from pyspark.sql.types import DataType, StructType

from rowtide.functions.json_text import (
    EMPTY_SCHEMA,
    STRING_MAP,
    string_schema,
    with_parsed_json,
)
from rowtide.functions.times import epoch_of
from rowtide.functions.values import parse_boolean, parse_long
from rowtide.operators import prefilter
from rowtide.schemas import POSITION_COLUMNS, POSITION_SCHEMA

WRITE_TYPES = ("insert", "update", "bootstrap-insert")
CHANGE_TYPES = (*WRITE_TYPES, "delete")
# Changes made by the application, excluding rows from a bootstrap load.
DML_TYPES = ("insert", "update", "delete")

ID_ONLY_SCHEMA = string_schema("id")

CHANGELOG_SCHEMA = (
    f"{POSITION_SCHEMA}, database string, table string, type string, ts bigint, xid bigint, "
    "data map<string,string>, old map<string,string>, pt timestamp"
)

_HEADER_SCHEMA = string_schema(
    "database", "table", "type", "ts", "xid", "commit", "xoffset"
)


def decode_envelopes(
    messages: DataFrame, *, data: DataType = STRING_MAP, old: DataType = EMPTY_SCHEMA
) -> DataFrame:
    """Add the parsed envelope fields and a ``malformed`` flag to every message.

    ``data`` and ``old`` are the read schemas for those payloads. A field that cannot be parsed as
    its type is null, and all fields are null for a malformed message.
    """
    payload_schema = StructType().add("data", data).add("old", old)
    parsed = with_parsed_json(
        messages, "_envelope", "msg_value", payload_schema, _HEADER_SCHEMA
    )
    return parsed.withColumns(
        {
            "malformed": expr("_envelope IS NULL"),
            "source_db": expr("_envelope.database"),
            "source_table": expr("_envelope.table"),
            "change_type": expr("_envelope.type"),
            "ts": parse_long("_envelope.ts"),
            "xid": parse_long("_envelope.xid"),
            "commit": parse_boolean("_envelope.commit"),
            "xoffset": parse_long("_envelope.xoffset"),
            "data": expr("_envelope.data"),
            "old": expr("_envelope.old"),
        }
    ).drop("_envelope")


def is_change(types: Collection[str] = CHANGE_TYPES) -> Column:
    """Check whether a decoded envelope is a change whose type exactly matches one of ``types``."""
    has_required_fields = expr("source_table IS NOT NULL AND data IS NOT NULL")
    return col("change_type").isin(*types) & has_required_fields


def read_changes(
    messages: DataFrame,
    *,
    types: Collection[str] = CHANGE_TYPES,
    database: str | None = None,
    tables: Collection[str] | None = None,
    since: datetime | None = None,
    data: DataType = STRING_MAP,
    old: DataType = EMPTY_SCHEMA,
) -> DataFrame:
    """Decode changes of the given types, optionally filtered by database, tables or start time."""
    if tables is not None or not {"insert", "update"} <= set(types):
        messages = prefilter.of_kinds(messages, types, tables)
    predicate = is_change(types)
    if database is not None:
        predicate &= col("source_db") == database
    if tables is not None:
        predicate &= col("source_table").isin(list(tables))
    if since is not None:
        messages = prefilter.made_since(messages, epoch_of(since))
        predicate &= col("ts") >= epoch_of(since)
    return decode_envelopes(messages, data=data, old=old).where(predicate)


def filter_keyed_changes(changes: DataFrame) -> DataFrame:
    """Keep changes that have a database, a table and an id, exposing the id as ``row_id``."""
    with_row_id = changes.withColumn("row_id", expr("data.id"))
    return with_row_id.where("source_db IS NOT NULL AND row_id IS NOT NULL")


def previous_key(key_column: Column | str = "id") -> Column:
    """Return a key column's value before an update, or null if the key did not change."""
    old_value = col("old")[key_column]
    return when(
        expr("change_type = 'update'") & (old_value != col("data")[key_column]),
        old_value,
    )


def change_envelope(data: Column, old: Column, *extra_fields: Column | str) -> Column:
    """Serialize a change as a JSON envelope for the change topic."""
    envelope = struct(
        expr("source_db AS database"),
        expr("source_table AS table"),
        expr("change_type AS type"),
        "ts",
        *extra_fields,
        data.alias("data"),
        old.alias("old"),
    )
    return to_json(envelope, {"ignoreNullFields": "true"})


def to_changelog_table(envelopes: DataFrame) -> DataFrame:
    """Project valid envelopes for SQL queries, with their original field names and processing time."""
    return envelopes.where("NOT malformed").selectExpr(
        *POSITION_COLUMNS,
        "source_db AS database",
        "source_table AS table",
        "change_type AS type",
        "ts",
        "xid",
        "data",
        "old",
        "current_timestamp() AS pt",
    )
