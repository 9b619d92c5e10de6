"""Routing rule definitions and their change history.

A rule's *listed* columns are the distinct, non-empty names in ``sink_columns``, untrimmed. Its
*key column* is ``sink_pk``, which defaults to ``id``. It is *usable* if it names a sink table and
lists at least one column.

Rule history is a set of *steps*, each of which upserts or deletes the rule for one source table.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    concat_ws,
    expr,
    flatten,
    forall,
    format_string,
    isnotnull,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    trim,
    when,
)

from rowtide.functions.json_text import string_schema
from rowtide.functions.names import is_safe_name
from rowtide.operators.binlog import decode_events, row_image, is_row_event
from rowtide.operators.keyed import latest
from rowtide.schemas import EVENT_ORDER, RULE_COLUMNS, RULE_SCHEMA

DEFAULT_KEY_COLUMN = "id"

STEP_SCHEMA = f"{RULE_SCHEMA}, changed_ms bigint, event_no bigint, stored boolean"
# Snapshot rows have no event number, so they sort first; within an event, the delete sorts first.
STEP_ORDER = (*EVENT_ORDER, "stored")


@dataclass(frozen=True)
class ConfigTable:
    """The source table that holds the rules; events from other tables are ignored."""

    database: str
    table: str = "table_process"


def key_column() -> Column:
    """Return a rule's key column, falling back to the default."""
    return expr(f"if(sink_pk != '', sink_pk, '{DEFAULT_KEY_COLUMN}')")


def get_table_options() -> Column:
    """Return a rule's options for creating its sink table, or an empty string if it has none."""
    return expr("coalesce(sink_extend, '')")


def includes_key_column() -> Column:
    """Check whether a normalized rule lists its key column; otherwise its rows have no key."""
    return expr("array_contains(listed, key_column)")


def is_usable() -> Column:
    """Check whether a normalized rule can route changes."""
    return expr("coalesce(sink_table, '') != '' AND size(listed) > 0")


def is_creatable() -> Column:
    """Check whether an external store can create a normalized rule's table with unquoted names."""
    has_safe_columns = forall("listed", lambda name: is_safe_name(trim(name)))
    return (
        is_usable()
        & includes_key_column()
        & is_safe_name(col("sink_table"))
        & has_safe_columns
    )


def normalize_rules(rules: DataFrame) -> DataFrame:
    """Add ``listed`` and ``key_column`` to each rule."""
    listed_columns = expr(
        "array_distinct(array_remove(split(coalesce(sink_columns, ''), ','), ''))"
    )
    return rules.withColumns({"listed": listed_columns, "key_column": key_column()})


def get_usable_rules(rules: DataFrame) -> DataFrame:
    """Return the rules that can route changes, with ``listed`` and ``key_column`` added."""
    return normalize_rules(rules).where(is_usable())


def decode_rule_events(changelog: DataFrame) -> DataFrame:
    """Decode the changelog of the configuration table."""
    rule_schema = string_schema(*RULE_COLUMNS)
    return decode_events(changelog, before=rule_schema, after=rule_schema)


def snapshot_to_steps(snapshot: DataFrame) -> DataFrame:
    """Convert a snapshot of the configuration table to upsert steps."""
    null_order_columns = [f"bigint(NULL) AS {name}" for name in EVENT_ORDER]
    return snapshot.selectExpr(*RULE_COLUMNS, *null_order_columns, "true AS stored")


def events_to_steps(events: DataFrame, config: ConfigTable) -> DataFrame:
    """Convert decoded events to steps: delete the before image, then upsert the after image.

    Deleting first removes the rule under the old name when an update renames the source table.
    """
    has_source_table = isnotnull(row_image()["source_table"])
    unpivot_sql = (
        "stack(2, before, false, if(op = 'd', NULL, after), true) AS (rule, stored)"
    )
    return (
        events.where(is_row_event(config.database, config.table) & has_source_table)
        .selectExpr(*EVENT_ORDER, unpivot_sql)
        .where("rule.source_table IS NOT NULL")
        .select("rule.*", *EVENT_ORDER, "stored")
    )


def rule_steps(
    snapshot: DataFrame, changelog: DataFrame, config: ConfigTable
) -> DataFrame:
    """Union the steps from a snapshot and the changelog that follows it."""
    return snapshot_to_steps(snapshot).unionByName(
        events_to_steps(decode_rule_events(changelog), config)
    )


def get_current_rules(steps: DataFrame) -> DataFrame:
    """Return the rules in effect after all steps, each with the ``event_no`` of its last upsert."""
    latest_steps = latest(steps, ["source_table"], STEP_ORDER)
    return latest_steps.where("stored").select(*RULE_COLUMNS, "event_no")


def stored_rules(steps: DataFrame) -> DataFrame:
    """Return every upserted rule with sort key ``seen``: snapshot rows by name, then event order."""
    sort_key = struct(*EVENT_ORDER, "source_table").alias("seen")
    return steps.where("stored").select(*RULE_COLUMNS, sort_key)


def get_last_stored_rules(steps: DataFrame) -> DataFrame:
    """Return each source table's latest rule with defaults applied; ``active`` unless deleted."""
    sort_key = struct(*STEP_ORDER)
    rule = struct(*RULE_COLUMNS, "event_no")
    latest_rules = steps.groupBy("source_table").agg(
        max_by(rule, when(col("stored"), sort_key)).alias("rule"),
        max_by("stored", sort_key).alias("active"),
    )
    return (
        latest_rules.where("rule IS NOT NULL")
        .select("rule.*", "active")
        .withColumns({"sink_pk": key_column(), "sink_extend": get_table_options()})
        .select(*RULE_COLUMNS, "active", "event_no")
    )


def build_rule_versions(steps: DataFrame) -> DataFrame:
    """Build the SCD Type 2 rule history, with each version valid during ``[from_ms, to_ms)``."""
    window_sql = f"(PARTITION BY source_table ORDER BY {', '.join(STEP_ORDER)})"
    versions = steps.distinct().selectExpr(
        "source_table",
        f"int(count_if(stored) OVER {window_sql}) AS version",
        *RULE_COLUMNS[1:],
        "changed_ms AS from_ms",
        f"lead(changed_ms) OVER {window_sql} AS to_ms",
        f"lead(stored) OVER {window_sql} IS NULL AS is_current",
        "event_no",
        "stored",
    )
    return versions.where("stored").drop("stored")


def build_sink_layouts(rules: DataFrame) -> DataFrame:
    """Return one row per sink table with the union of the columns that its rules list.

    The key and table options come from the first rule, by source table name, that lists its key
    column, or from the first rule if none does.
    """
    table_settings = min_by(
        struct("key_column", get_table_options().alias("sink_extend")),
        struct(~includes_key_column(), "source_table"),
    )
    column_lists = sort_array(collect_list(struct("source_table", "listed")))["listed"]
    return (
        get_usable_rules(rules)
        .groupBy("sink_table")
        .agg(
            array_distinct(flatten(column_lists)).alias("listed"),
            table_settings.alias("defining"),
        )
        .select("sink_table", "listed", "defining.*")
    )


def build_create_statement(schema: str) -> Column:
    """Build the DDL that creates a normalized rule's sink table in an external SQL store."""
    column_definitions = expr(
        "transform(listed, name -> name || ' varchar' || if(name = key_column, ' primary key', ''))"
    )
    statement = format_string(
        "create table if not exists %s.%s(%s)",
        lit(schema),
        "sink_table",
        array_join(column_definitions, ","),
    )
    return concat_ws(" ", statement, expr("nullif(sink_extend, '')"))
