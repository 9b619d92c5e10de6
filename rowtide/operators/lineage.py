"""Derive hierarchies, primary key lineage and transaction conflicts from change events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, monotonically_increasing_id

from rowtide.functions.json_text import string_schema
from rowtide.functions.payloads import digest
from rowtide.functions.times import SECONDS_PER_HOUR, floor_to
from rowtide.operators import graphs, prefilter
from rowtide.operators.envelopes import (
    ID_ONLY_SCHEMA,
    previous_key,
    filter_keyed_changes,
    read_changes,
)
from rowtide.operators.keyed import aggregate, earliest, latest
from rowtide.runtime.scratch import materialize
from rowtide.schemas import CHANGE_ORDER, POSITION_COLUMNS, SOURCE_ROW_KEY


def build_hierarchy_paths(
    messages: DataFrame, database: str, table: str, parent_column: str = "parent_id"
) -> DataFrame:
    """Compute the root, depth and path of each non-deleted row in a self-referencing table.

    ``status`` is "rooted", "orphan" if an ancestor is missing, or "loop" on or below a cycle.
    """
    data_schema = string_schema("id", parent_column)
    changes = filter_keyed_changes(
        read_changes(messages, database=database, tables=[table], data=data_schema)
    )
    parent = col("data")[parent_column].alias("parent")
    node_changes = changes.select(
        expr("row_id AS node"), parent, "change_type", *CHANGE_ORDER
    )
    active_nodes = latest(node_changes, ["node"], CHANGE_ORDER).where(
        "change_type != 'delete'"
    )
    is_rooted = f"status = '{graphs.ROOTED}'"
    return graphs.resolve_roots_with_paths(active_nodes).selectExpr(
        "node AS row_id",
        "status",
        f"if({is_rooted}, top, NULL) AS root_id",
        f"if({is_rooted}, hops, NULL) AS depth",
        f"if({is_rooted}, path, NULL) AS path",
    )


def trace_key_lineage(messages: DataFrame) -> DataFrame:
    """Map each retired id to its row's current id and the number of key changes in between."""
    candidates = prefilter.replacing(messages, "id")
    updates = read_changes(
        candidates, types=["update"], data=ID_ONLY_SCHEMA, old=ID_ONLY_SCHEMA
    )
    key_changes = (
        filter_keyed_changes(updates)
        .withColumn("former_id", previous_key())
        .where("former_id IS NOT NULL")
        .select(
            digest("msg_value").alias("digest"),
            expr("struct(source_db, source_table, former_id AS id) AS former"),
            expr("struct(source_db, source_table, row_id AS id) AS parent"),
            *CHANGE_ORDER,
        )
    )
    # An id is retired if it is the old key in the latest key change that involves it.
    unpivot_sql = "stack(2, former, true, parent, false) AS (node, leads_away)"
    endpoints = earliest(key_changes, ["digest"], POSITION_COLUMNS).selectExpr(
        unpivot_sql, "parent", *CHANGE_ORDER
    )
    retired_ids = latest(endpoints, ["node"], CHANGE_ORDER).where("leads_away")
    return graphs.resolve_roots(retired_ids).selectExpr(
        "node.source_db",
        "node.source_table",
        "node.id AS former_id",
        "top.id AS final_id",
        "hops",
    )


def find_deleted_row_ids(messages: DataFrame, database: str, table: str) -> DataFrame:
    """Return every historical id of a table's deleted rows as ``row_id``.

    Ids linked by updates, transitively and in either direction, identify the same row. The row is
    deleted if the latest change across those ids is a delete, which supplies ``last_id`` and
    ``deleted_ts``.
    """
    changes = read_changes(
        messages,
        database=database,
        tables=[table],
        data=ID_ONLY_SCHEMA,
        old=ID_ONLY_SCHEMA,
    )
    keyed_changes = filter_keyed_changes(changes).select(
        "row_id", previous_key().alias("former_id"), "change_type", *CHANGE_ORDER
    )
    latest_changes = materialize(
        latest(keyed_changes, ["row_id", "former_id"], CHANGE_ORDER)
    )
    ids = (
        latest_changes.selectExpr("stack(2, row_id, former_id) AS row_id")
        .dropna()
        .distinct()
    )
    nodes = materialize(
        ids.sortWithinPartitions("row_id").withColumn(
            "node", monotonically_increasing_id()
        )
    )
    edges = (
        latest_changes.join(nodes.toDF("former_id", "former"), "former_id")
        .join(nodes, "row_id")
        .selectExpr(
            "0 AS scope", "least(node, former) AS low", "greatest(node, former) AS high"
        )
    )
    components = nodes.join(graphs.find_connected_components(edges), "node", "left")
    identities = materialize(
        components.selectExpr("row_id", "coalesce(component, node) AS identity")
    )
    latest_per_identity = latest(
        latest_changes.join(identities, "row_id"), ["identity"], CHANGE_ORDER
    )
    deletes = latest_per_identity.where("change_type = 'delete'")
    deleted_identities = deletes.selectExpr(
        "identity", "row_id AS last_id", "ts AS deleted_ts"
    )
    return identities.join(deleted_identities, "identity").drop("identity")


def build_replay_groups(messages: DataFrame) -> DataFrame:
    """Group each hour's transactions so that no two groups change the same row.

    Transactions that share a row are linked to the one with the lowest ``xid`` rather than
    pairwise, so the graph has fewer edges than the topic has changes.
    """
    changes = filter_keyed_changes(read_changes(messages, data=ID_ONLY_SCHEMA)).dropna(
        subset=["ts", "xid"]
    )
    writes = materialize(changes.select("xid", "ts", *SOURCE_ROW_KEY))
    transactions = aggregate(
        writes, ["xid"], floor_to(F.min("ts"), SECONDS_PER_HOUR).alias("scope")
    )
    conflict_key = ["scope", *SOURCE_ROW_KEY]
    hourly_writes = writes.join(transactions, "xid").select(*conflict_key, "xid")
    xid_bounds = aggregate(
        hourly_writes,
        conflict_key,
        expr("min(xid) AS low"),
        expr("max(xid) AS highest"),
    )
    edges = (
        hourly_writes.join(xid_bounds.where("low < highest"), conflict_key)
        .where("low < xid")
        .selectExpr("scope", "low", "xid AS high")
    )
    components = materialize(graphs.find_connected_components(edges)).toDF(
        "xid", "group_id"
    )
    non_root_counts = aggregate(components, ["group_id"], expr("count(*) AS followers"))
    return (
        transactions.join(components, "xid", "left")
        .withColumn("group_id", coalesce("group_id", "xid"))
        .join(non_root_counts, "group_id", "left")
        .selectExpr(
            "xid",
            "scope AS hour_start",
            "group_id",
            "zeroifnull(followers) + 1 AS group_size",
        )
    )
