"""Decode, expand, encode and compact keyed JSON changelogs.

The message key identifies a row. A non-null value upserts the whole row, and a null value (a
*tombstone*) deletes it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
)
from pyspark.sql.types import StructType

from rowtide.functions.json_text import to_compact_json, string_schema, with_parsed_json
from rowtide.functions.times import add_seconds
from rowtide.functions.values import parse_columns
from rowtide.operators.envelopes import read_changes
from rowtide.operators.json_tables import encode_row
from rowtide.operators.keyed import latest
from rowtide.operators.rejects import REJECTED, filter_accepted, build_rejected_column
from rowtide.operators.timeline import Timeline, last_before
from rowtide.schemas import (
    ARRIVAL_ORDER,
    ARRIVAL_SCHEMA,
    MESSAGE_COLUMNS,
    POSITION_COLUMNS,
)


@dataclass(frozen=True)
class Changelog:
    """Table definition for a keyed changelog: a DDL schema string and the key column names."""

    columns: str
    keys: tuple[str, ...]

    @cached_property
    def schema(self) -> StructType:
        """The full table schema."""
        return StructType.fromDDL(self.columns)

    @property
    def key_schema(self) -> StructType:
        """The schema of the key columns."""
        return StructType([self.schema[name] for name in self.keys])

    @property
    def value_schema(self) -> StructType:
        """The schema of the non-key columns."""
        return StructType(
            [field for field in self.schema if field.name not in self.keys]
        )

    @property
    def update_schema(self) -> str:
        """The DDL schema of accepted rows from ``decode_updates``."""
        row_ddl = f"row struct<{self.value_schema.toDDL()}>"
        return f"{self.key_schema.toDDL()}, {ARRIVAL_SCHEMA}, {row_ddl}"


def decode_updates(messages: DataFrame, changelog: Changelog) -> DataFrame:
    """Decode messages into typed keys and a ``row`` struct of non-key columns (null for tombstones).

    Keys are compared by parsed value, regardless of JSON formatting. A message is rejected if a key
    column is missing or its value is neither an object nor a tombstone.
    """
    key_schema = changelog.key_schema
    value_schema = changelog.value_schema
    parsed = with_parsed_json(
        messages, "_key", "msg_key", string_schema(*key_schema.names)
    )
    parsed = with_parsed_json(
        parsed, "_value", "msg_value", string_schema(*value_schema.names)
    )
    keyed = parsed.select(
        *MESSAGE_COLUMNS, "_value", *parse_columns("_key", key_schema)
    )
    bad_value = expr("msg_value IS NOT NULL AND _value IS NULL")
    reason = when(_any_null(changelog.keys), "bad_key").when(bad_value, "bad_value")
    row = when(isnotnull("_value"), struct(*parse_columns("_value", value_schema)))
    return keyed.select(
        *changelog.keys,
        *ARRIVAL_ORDER,
        row.alias("row"),
        build_rejected_column(reason, MESSAGE_COLUMNS),
    )


def get_latest_updates(
    messages: DataFrame, changelog: Changelog, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the latest update for each key, along with all rejected messages."""
    return latest(
        decode_updates(messages, changelog), [*changelog.keys, REJECTED], order
    )


def get_live_rows(
    updates: DataFrame, changelog: Changelog, *extra_columns: str
) -> DataFrame:
    """Return the current table rows from the latest updates, excluding tombstones and rejects."""
    return (
        filter_accepted(updates)
        .where("row IS NOT NULL")
        .select(*changelog.keys, "row.*", *extra_columns)
    )


def to_retract_stream(
    updates: DataFrame, state: DataFrame, changelog: Changelog
) -> DataFrame:
    """Convert updates to a retract stream (``kind`` +I, -U, +U or -D) for downstream aggregation.

    ``state`` holds the latest prior update for each key. Both inputs should be cached.
    """
    combined = state.selectExpr("*", "false AS is_new").unionByName(
        updates.selectExpr("*", "true AS is_new")
    )
    timeline = Timeline.of(combined, changelog.keys, ["is_new", *ARRIVAL_ORDER])
    row_images_sql = """stack(2,
        if(row IS NULL, '-D', '-U'), previous.row,
        if(previous.row IS NULL, '+I', '+U'), row) AS (kind, side)"""
    return (
        timeline.scan(previous=last_before(struct("row")))
        .rows.where("is_new")
        .select(*POSITION_COLUMNS, *changelog.keys, expr(row_images_sql))
        .where("side IS NOT NULL")
        .select(*POSITION_COLUMNS, "kind", *changelog.keys, "side.*")
    )


def encode_changes(
    messages: DataFrame, database: str, table: str, changelog: Changelog
) -> DataFrame:
    """Encode one table's changes as keyed changelog messages.

    Each change emits a message with ``seq`` 1. A key update first emits a tombstone for the previous
    key, with ``seq`` 0, so that no stale row remains under that key.
    """
    schema, keys = changelog.schema, changelog.keys
    changes = read_changes(
        messages,
        database=database,
        tables=[table],
        data=string_schema(*schema.names),
        old=string_schema(*keys),
    )

    def encode_key(payload: str) -> Column:
        key_columns = parse_columns(payload, changelog.key_schema)
        return when(~_any_null(key_columns), encode_row(key_columns))

    data, old = col("data"), col("old")
    old_key = struct(*(coalesce(old[name], data[name]).alias(name) for name in keys))
    output_keys_sql = """stack(2,
        0, if(change_type = 'update' AND former != key, former, NULL),
        1, key) AS (seq, sent_key)"""
    has_value = expr("seq = 1 AND change_type != 'delete'")
    value = when(has_value, encode_row(parse_columns("data", schema)))
    return (
        changes.withColumn("before", old_key)
        .withColumns({"key": encode_key("data"), "former": encode_key("before")})
        .selectExpr(*ARRIVAL_ORDER, "change_type", "data", output_keys_sql)
        .where("sent_key IS NOT NULL")
        .select(
            *ARRIVAL_ORDER, "seq", expr("sent_key AS msg_key"), value.alias("msg_value")
        )
    )


def encode_table_diff(
    before: DataFrame, after: DataFrame, changelog: Changelog
) -> DataFrame:
    """Encode the diff between two table snapshots as keyed changelog messages."""
    keys = list(changelog.keys)
    row = struct(*changelog.schema.names)
    old_rows = before.select(*keys, row.alias("was"))
    new_rows = after.select(*keys, row.alias("now"))
    return (
        old_rows.join(new_rows, keys, "full")
        .where("was IS DISTINCT FROM now")
        .select(
            encode_row(keys).alias("msg_key"), to_compact_json("now").alias("msg_value")
        )
    )


def compact(messages: DataFrame, tombstone_retention_seconds: int) -> DataFrame:
    """Keep the latest message per partition and raw key, like broker log compaction.

    Tombstones within ``tombstone_retention_seconds`` of the log's end are kept for slow consumers.
    """
    log_end_time = messages.select(F.max("msg_time")).scalar()
    keyed = messages.select(*MESSAGE_COLUMNS).where("msg_key IS NOT NULL")
    within_retention = (
        add_seconds(col("msg_time"), tombstone_retention_seconds) >= log_end_time
    )
    latest_messages = latest(keyed, ["msg_partition", "msg_key"], ["msg_offset"])
    return latest_messages.where(isnotnull("msg_value") | within_retention)


def _any_null(columns: Sequence[Column | str]) -> Column:
    return array_contains(array(*map(isnull, columns)), True)
