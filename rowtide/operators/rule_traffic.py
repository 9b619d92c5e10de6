"""Check routing rules against topic traffic: validation, impact analysis and backfill detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_remove,
    count,
    count_if,
    explode,
    expr,
    forall,
    isnull,
    lit,
    regexp_replace,
    size,
    split,
    when,
)

from rowtide.functions.json_text import EMPTY_SCHEMA
from rowtide.functions.names import is_safe_name
from rowtide.functions.payloads import sorted_entries
from rowtide.operators.envelopes import CHANGE_TYPES, WRITE_TYPES, read_changes
from rowtide.operators.keyed import latest
from rowtide.operators.routing import (
    is_valid_at_event_time,
    add_row_key_and_prune,
    build_versioned_routes,
    parse_routable_changes,
    build_routes,
)
from rowtide.operators.rules import normalize_rules, is_usable, includes_key_column
from rowtide.schemas import CHANGE_ORDER, DIMENSION_ROW_KEY

# Compare a change's previous route (the ``was`` struct) with its current one (top-level columns).
_PREVIOUS_ROUTE = "struct(sink_table, listed, key_column) AS was"
_KEYS_DIFFER = "data[was.key_column] IS DISTINCT FROM data[key_column]"
_PROJECTIONS_DIFFER = """was.listed != listed AND
    exists(map_keys(data), name -> array_contains(was.listed, name) != array_contains(listed, name))
"""


def validate_rules(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per rule and problem that would break table creation or silently lose data."""
    changes = parse_routable_changes(
        messages, build_routes(rules), types=CHANGE_TYPES, data=EMPTY_SCHEMA
    )
    active_tables = changes.selectExpr("source_table", "true AS has_traffic").distinct()
    rules_per_sink = count_if(is_usable()).over(Window.partitionBy("sink_table"))
    normalized = normalize_rules(rules).withColumn("sink_users", rules_per_sink)
    column_names = split(regexp_replace("sink_columns", r",+\z", ""), ",")
    checks = {
        "key_not_listed": ~includes_key_column(),
        "bad_name": ~forall(expr("array_append(listed, sink_table)"), is_safe_name),
        "empty_name": array_contains(column_names, ""),
        "repeated_name": size(array_remove(column_names, "")) > size("listed"),
        "shared_sink": expr("sink_users > 1"),
        "no_traffic": isnull("has_traffic"),
    }
    failed_checks = array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )
    problems = when(is_usable(), failed_checks).otherwise(array(lit("unusable")))
    return normalized.join(active_tables, "source_table", "left").select(
        "source_table", explode(problems).alias("problem")
    )


def compute_column_coverage(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Count, per rule, how often each listed or observed column was present and non-null."""
    routes = build_routes(rules)
    observed_columns = (
        parse_routable_changes(messages, routes)
        .join(routes.frame, "source_table", "left_semi")
        .selectExpr(
            "source_table",
            "posexplode_outer(data) AS (place, column_name, text)",
            "false AS listed",
        )
    )
    listed_columns = routes.rows.selectExpr(
        "source_table", "explode(listed) AS column_name", "true AS listed"
    )
    # Count each change at its first field, so the per-table total needs no second pass.
    counts = (
        observed_columns.unionByName(listed_columns, allowMissingColumns=True)
        .groupBy("source_table", "column_name")
        .agg(
            expr("bool_or(listed) AS listed"),
            expr("count_if(NOT listed AND coalesce(place, 0) = 0) AS changes"),
            expr("count(place) AS present"),
            expr("count(text) AS filled"),
        )
    )
    table_total = F.sum("changes").over(Window.partitionBy("source_table"))
    return counts.withColumn("changes", table_total).where("column_name IS NOT NULL")


def compute_rule_change_impact(
    messages: DataFrame, old_rules: DataFrame, new_rules: DataFrame
) -> DataFrame:
    """Count each table's changes by the effect of replacing ``old_rules`` with ``new_rules``."""
    effect_sql = f"""
        CASE WHEN was IS NULL AND sink_table IS NULL THEN 'unrouted'
             WHEN was IS NULL THEN 'gained'
             WHEN sink_table IS NULL THEN 'lost'
             WHEN was.sink_table != sink_table THEN 'moved'
             WHEN {_KEYS_DIFFER} THEN 'rekeyed'
             WHEN {_PROJECTIONS_DIFFER} THEN 'reshaped'
             ELSE 'same' END AS effect"""
    old_routes = build_routes(old_rules).frame.selectExpr(
        "source_table", _PREVIOUS_ROUTE
    )
    return (
        read_changes(messages, types=WRITE_TYPES)
        .join(old_routes, "source_table", "left")
        .join(build_routes(new_rules).frame, "source_table", "left")
        .selectExpr(
            "source_table",
            effect_sql,
            "was.sink_table AS old_sink",
            "sink_table AS new_sink",
        )
        .groupBy("source_table", "effect", "old_sink", "new_sink")
        .agg(count("*").alias("changes"))
    )


def find_rows_to_backfill(messages: DataFrame, rule_versions: DataFrame) -> DataFrame:
    """Find dimension rows whose latest change was dropped or routed differently by past rules."""
    routes = build_versioned_routes(rule_versions)
    current_routes = routes.frame.where("is_current").drop("from_ts", "to_ts")
    historical_routes = routes.frame.selectExpr(
        "source_table AS rule_table", "from_ts", "to_ts", _PREVIOUS_ROUTE
    )
    reason_sql = f"""
        CASE WHEN was IS NULL THEN 'no_rule'
             WHEN was.sink_table != sink_table OR {_KEYS_DIFFER} THEN 'other_row'
             WHEN {_PROJECTIONS_DIFFER} THEN 'other_columns' END"""
    compared = (
        parse_routable_changes(messages, routes)
        .where("ts IS NOT NULL")
        .join(current_routes, "source_table")
        .join(
            historical_routes,
            expr("source_table = rule_table") & is_valid_at_event_time(),
            "left",
        )
        .withColumn("reason", expr(reason_sql))
    )
    routed = (
        add_row_key_and_prune(compared)
        .where("row_key IS NOT NULL")
        .select(*DIMENSION_ROW_KEY, *CHANGE_ORDER, "reason", "data")
    )
    return (
        latest(routed, DIMENSION_ROW_KEY, CHANGE_ORDER)
        .where("reason IS NOT NULL")
        .select(
            *DIMENSION_ROW_KEY, "reason", "ts", sorted_entries("data").alias("data")
        )
    )
