"""Check the change topic for missing or out-of-order changes and incomplete loads or transactions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, xxhash64

from rowtide.functions.json_text import EMPTY_SCHEMA, STRING_MAP
from rowtide.functions.payloads import with_pushdown_barrier, digest
from rowtide.operators import prefilter
from rowtide.operators.envelopes import (
    ID_ONLY_SCHEMA,
    decode_envelopes,
    filter_keyed_changes,
    read_changes,
)
from rowtide.operators.keyed import MAX_BROADCAST_HASHES, earliest
from rowtide.operators.timeline import Timeline, last_before, max_before
from rowtide.runtime.scratch import materialize
from rowtide.schemas import (
    ARRIVAL_ORDER,
    CHANGE_ORDER,
    POSITION_COLUMNS,
    SOURCE_ROW_KEY,
)

LOAD_START = "bootstrap-start"
LOAD_ROW = "bootstrap-insert"
LOAD_END = "bootstrap-complete"

TRANSACTION_PART_SCHEMA = "xid bigint, digest binary, source_table string, ts bigint, commit boolean, xoffset bigint"
TRANSACTION_SCHEMA = "xid bigint, changes bigint, source_tables array<string>, first_ts bigint, complete boolean"


def find_change_gaps(messages: DataFrame) -> DataFrame:
    """Find changes inconsistent with their row's previous state, indicating a missing change."""
    changes = filter_keyed_changes(read_changes(messages, old=STRING_MAP)).where(
        "ts IS NOT NULL"
    )
    columns = (*SOURCE_ROW_KEY, *CHANGE_ORDER, "change_type", "data", "old")
    hashed = materialize(changes.select(*columns, digest("msg_value").alias("digest")))
    state = expr("struct(if(change_type = 'delete', NULL, data) AS data)")
    deduplicated = hashed.join(
        _find_duplicate_positions(hashed), list(POSITION_COLUMNS), "left_anti"
    ).drop("digest")
    with_previous = (
        Timeline.of(deduplicated, SOURCE_ROW_KEY, CHANGE_ORDER)
        .scan(previous=last_before(state))
        .rows
    )

    # Skip bootstrap inserts, which re-emit rows, and id updates, whose history is under the old id.
    is_key_update = (
        "change_type = 'update' AND old IS NOT NULL AND map_contains_key(old, 'id')"
    )
    should_check = f"previous IS NOT NULL AND change_type != '{LOAD_ROW}' AND NOT ({is_key_update})"
    mismatches_sql = """map_filter(previous.data, (name, text) -> if(
        map_contains_key(old, name),
        text IS DISTINCT FROM old[name],
        text IS DISTINCT FROM data[name] AND map_contains_key(data, name)))"""
    is_comparable = "change_type != 'insert' AND previous.data IS NOT NULL"
    mismatched_columns = expr(
        f"if({is_comparable}, sort_array(map_keys({mismatches_sql})), array())"
    )
    problem_sql = """
        CASE WHEN change_type = 'insert' THEN if(previous.data IS NULL, NULL, 'missing_delete')
             WHEN previous.data IS NULL THEN 'missing_insert'
             WHEN size(differing) > 0 THEN 'missing_update' END AS problem"""
    return (
        with_previous.where(should_check)
        .withColumn("differing", with_pushdown_barrier(mismatched_columns))
        .selectExpr(*POSITION_COLUMNS, *SOURCE_ROW_KEY, problem_sql, "differing")
        .where("problem IS NOT NULL")
    )


def find_out_of_order_changes(messages: DataFrame) -> DataFrame:
    """Find changes that arrived after a newer one for the row and would overwrite it in a naive sink."""
    changes = filter_keyed_changes(read_changes(messages, data=ID_ONLY_SCHEMA)).where(
        "ts IS NOT NULL"
    )
    arrivals = materialize(changes.select(*SOURCE_ROW_KEY, *ARRIVAL_ORDER, "ts"))
    return (
        Timeline.of(arrivals, SOURCE_ROW_KEY, ARRIVAL_ORDER)
        .scan(newest_ts=max_before(col("ts")))
        .rows.where("ts < newest_ts")
        .select(*POSITION_COLUMNS, *SOURCE_ROW_KEY, "ts", "newest_ts")
    )


def find_multi_partition_rows(messages: DataFrame) -> DataFrame:
    """Find rows whose changes span multiple partitions and therefore have no ordering guarantee."""
    changes = filter_keyed_changes(read_changes(messages, data=ID_ONLY_SCHEMA))
    partition_counts = changes.groupBy(*SOURCE_ROW_KEY, "msg_partition").agg(
        expr("count(*) AS changes")
    )
    totals = expr("count(*) AS partitions"), expr("sum(changes) AS changes")
    return (
        partition_counts.groupBy(*SOURCE_ROW_KEY).agg(*totals).where("partitions > 1")
    )


def summarize_table_loads(messages: DataFrame) -> DataFrame:
    """Summarize row counts and completion for each bootstrap load, delimited by start markers."""
    table_key = ["source_db", "source_table"]
    types = [LOAD_START, LOAD_ROW, LOAD_END]
    not_start_sql = f"change_type != '{LOAD_START}' AS follows"
    load_events = materialize(
        decode_envelopes(prefilter.of_kinds(messages, types), data=ID_ONLY_SCHEMA)
        .where(col("change_type").isin(types))
        .dropna(subset=[*table_key, "ts"])
        .selectExpr(
            *table_key, "ts", not_start_sql, *POSITION_COLUMNS, "change_type", "data.id"
        )
    )
    start_ts = expr("if(follows, NULL, ts)")
    return (
        Timeline.of(load_events, table_key, ["ts", "follows", *POSITION_COLUMNS])
        .scan(earlier_start=max_before(start_ts))
        .rows.withColumn("started_ts", coalesce(start_ts, "earlier_start"))
        .where("started_ts IS NOT NULL")
        .groupBy(*table_key, "started_ts")
        .agg(
            expr(f"min(if(change_type = '{LOAD_END}', ts, NULL)) AS completed_ts"),
            expr(f"count_if(change_type = '{LOAD_ROW}') AS messages"),
            expr(
                f"count(DISTINCT if(change_type = '{LOAD_ROW}', id, NULL)) AS distinct_ids"
            ),
        )
    )


def extract_transaction_parts(messages: DataFrame) -> DataFrame:
    """Extract transaction metadata from each change. Redelivered messages yield identical rows."""
    changes = read_changes(messages, data=EMPTY_SCHEMA).where("xid IS NOT NULL")
    return changes.select(
        "xid",
        digest("msg_value").alias("digest"),
        "source_table",
        "ts",
        "commit",
        "xoffset",
    )


def get_transaction_status(distinct_parts: DataFrame) -> DataFrame:
    """Report whether each transaction's distinct parts include its commit and all prior changes."""
    totals = (
        distinct_parts.withColumn("number", expr("if(commit, NULL, xoffset)"))
        .groupBy("xid")
        .agg(
            expr("count(*) AS changes"),
            expr("sort_array(collect_set(source_table)) AS source_tables"),
            expr("min(ts) AS first_ts"),
            expr("count_if(commit) AS commits"),
            expr("count(DISTINCT number) AS numbers"),
            expr("min(number) AS lowest"),
            expr("max(number) AS highest"),
        )
    )
    is_contiguous = "numbers = 0 OR (lowest = 0 AND highest = numbers - 1)"
    is_complete = (
        f"commits = 1 AND numbers = changes - 1 AND ({is_contiguous}) AS complete"
    )
    return totals.selectExpr("xid", "changes", "source_tables", "first_ts", is_complete)


def _find_duplicate_positions(changes: DataFrame) -> DataFrame:
    """Return the positions of materialized changes that repeat an earlier ``digest``.

    Only digests and positions are read. If the result is small enough to broadcast, the caller's
    anti join avoids shuffling payloads.
    """
    hashes = changes.select(
        "digest", *POSITION_COLUMNS, xxhash64("digest").alias("short")
    )
    repeated_hashes = materialize(hashes.groupBy("short").count().where("count > 1"))
    candidates = materialize(
        hashes.join(repeated_hashes, "short", "left_semi").drop("short")
    )
    duplicates = materialize(
        candidates.subtract(earliest(candidates, ["digest"], POSITION_COLUMNS)).select(
            *POSITION_COLUMNS
        )
    )
    return (
        broadcast(duplicates)
        if len(POSITION_COLUMNS) * duplicates.count() <= MAX_BROADCAST_HASHES
        else duplicates
    )
