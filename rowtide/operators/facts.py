"""Enrich facts with dimension rows by event time or by arrival order in the topic.

Facts and dimension changes share one timeline per dimension key, so a hot key costs a single pass
over its facts and versions instead of their Cartesian product.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, expr, struct, when

from rowtide.functions.names import quoted
from rowtide.functions.times import add_seconds, timestamp_literal
from rowtide.operators.envelopes import WRITE_TYPES, read_changes
from rowtide.operators.keyed import aggregate
from rowtide.operators.routing import build_routes
from rowtide.operators.timeline import Timeline, first_after, last_before
from rowtide.runtime.scratch import materialize
from rowtide.schemas import ARRIVAL_ORDER, CHANGE_ORDER


@dataclass(frozen=True)
class FactLookup:
    """Configuration for a fact-to-dimension join: the tables, join key and columns to select."""

    database: str
    fact_table: str
    foreign_key: str
    sink_table: str
    fact_members: tuple[str, ...]
    dimension_members: tuple[str, ...]


def extract_facts_and_versions(
    messages: DataFrame, rules: DataFrame, lookup: FactLookup
) -> DataFrame:
    """Extract ``fact`` and ``version`` records in one pass, keyed by the dimension's ``row_key``."""
    routes = build_routes(rules.where(col("sink_table") == lookup.sink_table))
    source_tables = routes.values("source_table")
    tables = None if source_tables is None else [lookup.fact_table, *source_tables]
    is_fact = (
        (col("source_db") == lookup.database)
        & (col("source_table") == lookup.fact_table)
        & (col("change_type") == "insert")
    )
    data = col("data")
    fact_columns = [data[name].alias(name) for name in lookup.fact_members]
    version_columns = [
        when(array_contains("listed", name), data[name]).alias(name)
        for name in lookup.dimension_members
    ]
    # A rule may route the fact table to the dimension, so a change can be both a fact and a version.
    records_sql = f"""stack(2,
        data.{quoted(lookup.foreign_key)}, fact, NULL,
        data[key_column], NULL, version) AS (row_key, fact, version)"""
    return (
        read_changes(messages, types=WRITE_TYPES, tables=tables)
        .join(routes.frame, "source_table", "left")
        .withColumns(
            {
                "fact": when(is_fact, struct(*fact_columns)),
                "version": struct(*version_columns),
            }
        )
        .selectExpr("msg_time", *CHANGE_ORDER, records_sql)
        .where("fact IS NOT NULL OR (version IS NOT NULL AND row_key IS NOT NULL)")
    )


def lookup_as_of(records: DataFrame) -> DataFrame:
    """As-of join each distinct fact to the latest ``version`` with ``version_ts <= ts``.

    The fact fields must include ``id``, which is used to deduplicate redelivered facts.
    """
    keyed = records.where(
        "ts IS NOT NULL AND (fact IS NULL OR fact.id IS NOT NULL)"
    ).selectExpr(
        "fact.id AS fact_id",
        "if(fact IS NULL, struct(row_key, ts), NULL) AS version_id",
        "struct(row_key, ts, fact, version) AS row",
        f"struct({', '.join(CHANGE_ORDER)}) AS place",
    )
    # Keep the first occurrence of each fact and the last version of each row per second.
    selected_row = expr(
        "if(fact_id IS NULL, max_by(row, place), min_by(row, place)) AS row"
    )
    deduplicated = aggregate(keyed, ["fact_id", "version_id"], selected_row).select(
        "fact_id", "row.*"
    )
    # Versions have a null fact id, so they sort before facts with the same timestamp.
    return (
        Timeline.of(materialize(deduplicated), ["row_key"], ["ts", "fact_id"])
        .scan(found=last_before(expr("if(fact_id IS NULL, struct(ts, version), NULL)")))
        .rows.where("fact_id IS NOT NULL")
        .selectExpr("row_key", "ts", "fact", "found.ts AS version_ts", "found.version")
    )


def lookup_on_arrival(
    records: DataFrame, max_wait_seconds: int, now: datetime
) -> DataFrame:
    """Join each fact to the last version to arrive before it, or else the first within the timeout.

    ``status`` is "ready", "waited" (at most ``max_wait_seconds``) or "missing". It is null for a
    fact still pending at ``now``, the latest arrival time so far. ``records`` should be cached.
    """
    scanned = Timeline.of(records, ["row_key"], ARRIVAL_ORDER).scan(
        earlier=last_before(col("version")),
        later=first_after(expr("if(version IS NULL, NULL, struct(msg_time, version))")),
    )
    deadline = add_seconds(col("msg_time"), max_wait_seconds)
    status_sql = """
        CASE WHEN earlier IS NOT NULL THEN 'ready'
             WHEN later.msg_time <= deadline THEN 'waited'
             WHEN row_key IS NULL OR now > deadline THEN 'missing' END AS status"""
    version_sql = "coalesce(earlier, if(later.msg_time <= deadline, later.version, NULL)) AS version"
    return (
        scanned.rows.where("fact IS NOT NULL")
        .withColumns({"deadline": deadline, "now": timestamp_literal(now)})
        .selectExpr("row_key", *ARRIVAL_ORDER, "fact", status_sql, version_sql)
    )
