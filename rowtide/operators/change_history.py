"""Derive column audit trails, rollback plans and schemas from the source database's changes."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    expr,
    max_by,
    min_by,
    schema_of_variant,
    struct,
    substring_index,
)

from rowtide.functions.json_text import STRING_MAP, VARIANT_MAP
from rowtide.functions.payloads import sorted_entries, merge_entries
from rowtide.operators.envelopes import (
    DML_TYPES,
    previous_key,
    filter_keyed_changes,
    read_changes,
)
from rowtide.operators.keyed import aggregate
from rowtide.schemas import CHANGE_ORDER, POSITION_COLUMNS

# Maps a variant's Spark type name to its JSON type.
_JSON_TYPE_SQL = """
    CASE spark_type
        WHEN 'STRING' THEN 'string'
        WHEN 'VOID' THEN 'null'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array'
        ELSE 'number' END"""


def get_column_changes(messages: DataFrame) -> DataFrame:
    """Return an audit trail with one row per update and column whose string value changed."""
    return (
        read_changes(messages, types=["update"], old=STRING_MAP)
        .selectExpr("*", "explode(old) AS (column_name, old_value)")
        .selectExpr(
            *POSITION_COLUMNS,
            "column_name",
            "source_db",
            "source_table",
            "data.id AS row_id",
            "ts",
            "xid",
            "old_value",
            "data[column_name] AS new_value",
        )
        .where("old_value IS DISTINCT FROM new_value")
    )


def plan_rollback(
    messages: DataFrame, database: str, target_time: datetime
) -> DataFrame:
    """Plan one insert, update or delete per row to roll a database back to ``target_time``."""
    changes = read_changes(
        messages, types=DML_TYPES, database=database, since=target_time, old=STRING_MAP
    )
    # Treat an id update as a delete of the old row and an insert of a new one.
    transitions_sql = """stack(2,
        row_id, change_type != 'insert' AND former_id IS NULL, change_type != 'delete',
        former_id, true, false) AS (row_id, existed, remains)"""
    old_sql = "if(change_type = 'update', old, NULL) AS old"
    transitions = (
        filter_keyed_changes(changes)
        .withColumn("former_id", previous_key())
        .selectExpr("source_table", *CHANGE_ORDER, "data", old_sql, transitions_sql)
        .where("row_id IS NOT NULL")
    )
    sort_key = struct(*CHANGE_ORDER)
    row_states = aggregate(
        transitions,
        ["source_table", "row_id"],
        min_by(expr("if(existed, struct(data, old), NULL)"), sort_key).alias("was"),
        max_by(expr("if(remains, data, NULL)"), sort_key).alias("now"),
    )
    action_sql = "CASE WHEN was IS NULL THEN 'delete' WHEN now IS NULL THEN 'insert' ELSE 'update' END"
    return (
        row_states.withColumn("data", merge_entries(col("was.data"), col("was.old")))
        .where(~equal_null("data", sorted_entries("now")))
        .selectExpr("source_table", "row_id", f"{action_sql} AS action", "data")
    )


def infer_schemas(messages: DataFrame, database: str) -> DataFrame:
    """Infer each table's (column, JSON type) pairs, with counts and first and last timestamps."""
    # Count each change at its first field, so table totals do not need a second pass.
    type_stats = (
        read_changes(messages, database=database, data=VARIANT_MAP)
        .selectExpr(
            "source_table",
            "ts",
            "posexplode_outer(data) AS (place, column_name, value)",
        )
        .withColumn("spark_type", substring_index(schema_of_variant("value"), "<", 1))
        .groupBy("source_table", "column_name", expr(f"{_JSON_TYPE_SQL} AS json_type"))
        .agg(
            expr("count(*) AS changes"),
            expr("count_if(coalesce(place, 0) = 0) AS table_changes"),
            expr("min(ts) AS first_ts"),
            expr("max(ts) AS last_ts"),
        )
    )
    table_total = F.sum("table_changes").over(Window.partitionBy("source_table"))
    return type_stats.withColumn("table_changes", table_total).where(
        "column_name IS NOT NULL"
    )
