"""Route changes to dimension tables.

A change is *routed* by the usable rule for its table, regardless of database. Its ``data`` is then
pruned to the listed columns, and the key column's string value becomes its ``row_key``. The rules
are broadcast after a size check, so routing avoids a shuffle and scales with the input partitions.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    isnotnull,
    isnull,
    lit,
    substr,
    to_json,
    try_parse_json,
    when,
)
from pyspark.sql.types import DataType

from rowtide.functions.json_text import EMPTY_SCHEMA, STRING_MAP, get_variant_fields
from rowtide.functions.payloads import sorted_entries, prune_payload
from rowtide.functions.times import ceil_div, epoch_millis
from rowtide.operators.envelopes import WRITE_TYPES, change_envelope, read_changes
from rowtide.operators.rules import includes_key_column, get_usable_rules
from rowtide.operators.small_side import SmallSide
from rowtide.schemas import POSITION_COLUMNS


def build_routes(rules: DataFrame, *extra_columns: Column | str) -> SmallSide:
    """Build the routing lookup from the usable rules, materialized and size-checked for broadcast.

    ``key_column`` is null if it is not listed. ``kept`` holds the listed columns as a
    comma-separated string, which is faster than an array to search for every field of every change.
    """
    key_col = when(includes_key_column(), col("key_column")).alias("key_column")
    listed_csv = expr("array_join(listed, ',') AS kept")
    columns = [
        "source_table",
        "sink_table",
        "listed",
        listed_csv,
        key_col,
        *extra_columns,
    ]
    return SmallSide(get_usable_rules(rules).select(*columns))


def build_versioned_routes(rule_versions: DataFrame) -> SmallSide:
    """Build a route per rule version, valid for seconds ``[from_ts, to_ts)``; null is unbounded."""
    return build_routes(
        rule_versions.where("is_current OR to_ms IS NOT NULL"),
        ceil_div("from_ms", 1000).alias("from_ts"),
        ceil_div("to_ms", 1000).alias("to_ts"),
        "is_current",
        expr("event_no AS rule_event_no"),
    )


def is_valid_at_event_time() -> Column:
    """Check whether a versioned route was in effect at the start of a change's second ``ts``."""
    return expr("(from_ts IS NULL OR from_ts <= ts) AND (to_ts IS NULL OR ts < to_ts)")


def is_valid_at_arrival_time() -> Column:
    """Check whether a rule version's validity interval contains a message's ``msg_time``."""
    arrival_ms = epoch_millis("msg_time")
    has_started = isnull("from_ms") | (col("from_ms") <= arrival_ms)
    return has_started & (col("is_current") | (arrival_ms < col("to_ms")))


def parse_routable_changes(
    messages: DataFrame,
    routes: SmallSide,
    *,
    types: Collection[str] = WRITE_TYPES,
    data: DataType = STRING_MAP,
    old: DataType = EMPTY_SCHEMA,
) -> DataFrame:
    """Parse the changes that may match ``routes``; most others are filtered out before parsing."""
    tables = routes.values("source_table")
    return read_changes(messages, types=types, tables=tables, data=data, old=old)


def apply_routes(
    changes: DataFrame, routes: SmallSide, how: str = "inner"
) -> DataFrame:
    """Join changes with routes, pruning ``data`` and adding ``sink_table`` and ``row_key``.

    A left join keeps unmatched changes, with a null ``sink_table`` and empty ``data``.
    """
    return add_row_key_and_prune(changes.join(routes.frame, "source_table", how))


def add_row_key_and_prune(matched: DataFrame) -> DataFrame:
    """Add ``row_key`` to changes that have been joined with their route, and prune ``data``."""
    row_key = expr("data[key_column]")
    return matched.withColumns(
        {"row_key": row_key, "data": prune_payload("data", "kept")}
    )


def route_changes(
    messages: DataFrame,
    rules: DataFrame,
    *,
    types: Collection[str] = WRITE_TYPES,
    old: DataType = EMPTY_SCHEMA,
) -> DataFrame:
    """Parse and route the topic's changes. Deletes are excluded unless listed in ``types``."""
    routes = build_routes(rules)
    return apply_routes(
        parse_routable_changes(messages, routes, types=types, old=old), routes
    )


def route_changes_as_of(messages: DataFrame, rule_versions: DataFrame) -> DataFrame:
    """Route each change by the rule in effect at its event time, so replays are deterministic."""
    routes = build_versioned_routes(rule_versions)
    changes = parse_routable_changes(messages, routes).where("ts IS NOT NULL")
    return apply_routes(changes, routes).where(is_valid_at_event_time())


def select_enriched_changes(routed: DataFrame) -> DataFrame:
    """Project routed changes for downstream jobs: pruned ``data``, full ``old`` and sink table."""
    return routed.select(
        *POSITION_COLUMNS,
        "source_db",
        "source_table",
        "change_type",
        "ts",
        "xid",
        "sink_table",
        sorted_entries("data").alias("data"),
        sorted_entries("old").alias("old"),
    )


def build_enriched_envelopes(
    messages: DataFrame,
    rules: DataFrame,
    *extra_columns: str,
    types: Collection[str] = WRITE_TYPES,
) -> DataFrame:
    """Rebuild each routed change's envelope with ``data`` pruned and ``sinkTable`` set.

    All other fields and JSON value types are preserved. ``extra_columns`` are passed through.
    """
    routes = build_routes(
        rules, expr("to_json(cast(sink_table AS variant)) AS sink_json")
    )
    raw_json = expr("string(msg_value)")
    routed = (
        parse_routable_changes(messages, routes, types=types, data=EMPTY_SCHEMA)
        .join(routes.frame, "source_table")
        .withColumn("original", get_variant_fields(try_parse_json(raw_json)))
    )
    # Spark serializes maps much faster than variants, so concatenate the parts as strings.
    other_fields = expr(
        "map_filter(original, (name, _) -> name NOT IN ('data', 'sinkTable'))"
    )
    typed_envelope = concat(
        lit('{"sinkTable":'),
        col("sink_json"),
        lit(',"data":'),
        to_json(prune_payload(get_variant_fields("original.data"), "kept")),
        lit(","),
        substr(to_json(other_fields), lit(2)),
    )
    # The variant parser rejects non-strict JSON, such as duplicate keys; fall back to string values.
    payloads = from_json(
        raw_json,
        "data map<string,string>, old map<string,string>",
        {"allowUnquotedFieldNames": "true"},
    )
    metadata_fields = "xid", "commit", "xoffset", expr("sink_table AS sinkTable")
    fallback_envelope = change_envelope(
        prune_payload(payloads["data"], "kept"), payloads["old"], *metadata_fields
    )
    value = when(isnotnull("original"), typed_envelope).otherwise(fallback_envelope)
    return routed.select(
        *POSITION_COLUMNS, "sink_table", value.alias("value"), *extra_columns
    )
