"""Classify every message in the change topic as routed, or dropped with a reason."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, zeroifnull
from pyspark.sql.types import DataType

from rowtide.functions.json_text import EMPTY_SCHEMA, STRING_MAP
from rowtide.functions.names import normalize_name
from rowtide.operators import prefilter
from rowtide.operators.envelopes import WRITE_TYPES, decode_envelopes
from rowtide.operators.routing import add_row_key_and_prune, build_routes
from rowtide.schemas import MESSAGE_COLUMNS

ROUTED = "routed"
# Quarantined messages may be recovered by a repair or a new rule; drops are intentional.
QUARANTINE_OUTCOMES = ("malformed", "unmatched", "no_data")
DROPPED_OUTCOMES = ("delete", "other_type")
OUTCOMES = (ROUTED, *QUARANTINE_OUTCOMES, *DROPPED_OUTCOMES)

_OUTCOME_SQL = f"""
    CASE WHEN malformed THEN 'malformed'
         WHEN wanted IS NOT TRUE THEN if(change_type = 'delete', 'delete', 'other_type')
         WHEN sink_table IS NULL THEN 'unmatched'
         WHEN data IS NULL THEN 'no_data'
         ELSE '{ROUTED}' END"""


def classify_messages(
    messages: DataFrame,
    rules: DataFrame,
    *,
    types: Collection[str] = WRITE_TYPES,
    data: DataType = STRING_MAP,
    old: DataType = EMPTY_SCHEMA,
) -> DataFrame:
    """Decode and route every message, adding an ``outcome``: routed, or the reason it was not.

    If ``data`` is ``EMPTY_SCHEMA``, only the outcome and the sink table are computed.
    """
    classified = (
        decode_envelopes(messages, data=data, old=old)
        .join(build_routes(rules).frame, "source_table", "left")
        .withColumn("wanted", col("change_type").isin(*types))
        .withColumn("outcome", expr(_OUTCOME_SQL))
        .drop("wanted")
    )
    return classified if data == EMPTY_SCHEMA else add_row_key_and_prune(classified)


def count_daily_outcomes(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Count messages and bytes by arrival date and outcome."""
    return (
        classify_messages(messages, rules, data=EMPTY_SCHEMA)
        .groupBy(expr("date(msg_time) AS day"), "outcome")
        .agg(
            count("*").alias("messages"),
            F.sum(zeroifnull(length("msg_value"))).alias("value_bytes"),
        )
    )


def get_unmatched_messages(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the raw messages that would be routed if their table had a usable rule."""
    routes = build_routes(rules)
    candidates = prefilter.not_of_tables(messages, routes.values("source_table") or ())
    return (
        decode_envelopes(candidates, data=EMPTY_SCHEMA)
        .where(col("change_type").isin(*WRITE_TYPES))
        .join(routes.frame, "source_table", "left_anti")
        .select(*MESSAGE_COLUMNS, "source_db", "source_table")
    )


def summarize_unmatched_messages(unmatched: DataFrame, rules: DataFrame) -> DataFrame:
    """Summarize unmatched messages per table, with any rule that differs only in case or spaces."""
    normalized_name = normalize_name("source_table").alias("loose_name")
    near_matches = rules.groupBy(normalized_name).agg(
        F.min("source_table").alias("near_rule")
    )
    table_stats = unmatched.groupBy("source_db", "source_table").agg(
        count("*").alias("messages"),
        F.min("msg_time").alias("first_seen"),
        F.max("msg_time").alias("last_seen"),
    )
    return (
        table_stats.select("*", normalized_name)
        .join(near_matches, "loose_name", "left")
        .drop("loose_name")
    )
