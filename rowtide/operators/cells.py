"""Maintain a dimension store that keeps one cell per table, row and column.

Each cell records its last write timestamp and is only overwritten by a change that is at least as
recent. This preserves manual corrections and makes merges idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    expr,
    isnull,
    lit,
    map_keys,
    size,
    struct,
    when,
)

from rowtide.functions.payloads import diff_payload
from rowtide.functions.times import epoch_seconds
from rowtide.functions.values import format_value
from rowtide.operators.binlog import deduplicate_snapshot, row_schema
from rowtide.operators.envelopes import previous_key
from rowtide.operators.keyed import aggregate, latest
from rowtide.operators.routing import apply_routes, build_routes
from rowtide.operators.small_side import SmallSide
from rowtide.runtime.scratch import materialize
from rowtide.schemas import (
    CELL_KEY,
    CELL_COLUMNS,
    CELL_SCHEMA,
    CHANGE_ORDER,
    DIMENSION_ROW_KEY,
    POSITION_COLUMNS,
)

# The cell schema plus the remaining ordering columns of the change that wrote the cell.
ORDERED_CELL_SCHEMA = (
    f"{CELL_SCHEMA}, xid bigint, msg_partition bigint, msg_offset bigint"
)


def with_change_order(cells: DataFrame) -> DataFrame:
    """Add null ordering columns so stored cells sort before any change with the same timestamp."""
    null_columns = [f"bigint(NULL) AS {name}" for name in ("xid", *POSITION_COLUMNS)]
    return cells.selectExpr(*CELL_COLUMNS, *null_columns)


def drop_superseded_changes(changes: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep only the latest change for each row and set of payload columns.

    This reduces the number of changes to explode into cells for frequently updated rows.
    """
    with_shape = changes.withColumn("shape", map_keys("data"))
    return latest(
        with_shape, [*DIMENSION_ROW_KEY, "shape", *extra_keys], CHANGE_ORDER
    ).drop("shape")


def explode_to_cells(changes: DataFrame) -> DataFrame:
    """Explode ``data`` into one cell per entry, keeping ordering columns and null values."""
    cell = explode("data").alias("column_name", "cell_value")
    return changes.select(*DIMENSION_ROW_KEY, cell, *CHANGE_ORDER)


def merge_with_deletes(cells: DataFrame, routed: DataFrame) -> DataFrame:
    """Merge routed changes into the store in change order, including deletes and key changes.

    A cell is kept if its latest write follows the latest delete of its row. ``routed`` must include
    the decoded ``old`` payload.
    """
    operations_sql = """stack(2,
        row_key, if(change_type = 'delete', NULL, data),
        former_key, NULL) AS (row_key, data)"""
    upserts_and_deletes = (
        routed.dropna(subset=["row_key", "ts"])
        .withColumn("former_key", previous_key(col("key_column")))
        .selectExpr("sink_table", *CHANGE_ORDER, operations_sql)
        .where("row_key IS NOT NULL")
    )
    latest_changes = materialize(drop_superseded_changes(upserts_and_deletes))
    sort_key = struct(*CHANGE_ORDER)
    deletes = latest_changes.where("data IS NULL").select(
        *DIMENSION_ROW_KEY, sort_key.alias("removed")
    )
    return (
        latest(
            with_change_order(cells).unionByName(explode_to_cells(latest_changes)),
            CELL_KEY,
            CHANGE_ORDER,
        )
        .join(deletes, list(DIMENSION_ROW_KEY), "left")
        .where(isnull("removed") | (sort_key > col("removed")))
        .select(*CELL_COLUMNS)
    )


def measure_store_drift(cells: DataFrame, routed: DataFrame) -> DataFrame:
    """Compare each cell with its latest routed change and count cells per column and state.

    A cell is "missing" (not in the store), "unwritten" (not in the changes) or "equal". A mismatch
    is "behind" if a sync would overwrite it, or otherwise "ahead", e.g. after a manual correction.
    """
    changes = routed.where("row_key IS NOT NULL").select(
        *DIMENSION_ROW_KEY, *CHANGE_ORDER, "data"
    )
    writes = latest(
        explode_to_cells(drop_superseded_changes(changes)), CELL_KEY, CHANGE_ORDER
    )
    state_sql = """
        CASE WHEN stored IS NULL THEN 'missing'
             WHEN written IS NULL THEN 'unwritten'
             WHEN stored.cell_value <=> written.cell_value THEN 'equal'
             WHEN stored.ts <= written.ts THEN 'behind'
             ELSE 'ahead' END AS state"""
    return (
        cells.selectExpr(*CELL_KEY, "struct(cell_value, ts) AS stored")
        .join(
            writes.selectExpr(*CELL_KEY, "struct(cell_value, ts) AS written"),
            list(CELL_KEY),
            "full",
        )
        .groupBy("sink_table", "column_name", expr(state_sql))
        .agg(count("*").alias("cells"))
    )


def assemble_rows(cells: DataFrame, layouts: SmallSide) -> DataFrame:
    """Aggregate cells into rows for the tables in ``layouts``.

    ``stored`` maps the row's listed columns to string values; ``unlisted`` counts its other cells.
    """
    table_columns = layouts.frame.select("sink_table", "listed")
    is_listed = "array_contains(listed, column_name)"
    listed_cells = (
        f"collect_set(if({is_listed}, struct(column_name, cell_value), NULL))"
    )
    rows = aggregate(
        cells.join(table_columns, "sink_table"),
        DIMENSION_ROW_KEY,
        expr(f"map_from_entries({listed_cells}) AS stored"),
        expr(f"count_if(NOT {is_listed}) AS unlisted"),
    )
    return rows.join(table_columns, "sink_table")


def migrate_rows(cells: DataFrame, layouts: SmallSide) -> DataFrame:
    """Project each stored row onto its table's listed columns, counting those added and dropped."""
    return assemble_rows(cells, layouts).selectExpr(
        *DIMENSION_ROW_KEY,
        "map_from_arrays(listed, transform(listed, name -> stored[name])) AS data",
        "size(listed) - size(stored) AS added",
        "int(unlisted) AS dropped",
    )


def plan_refresh_actions(
    snapshot: DataFrame, table: str, rules: DataFrame, cells: DataFrame, key: str = "id"
) -> DataFrame:
    """Plan the actions that sync a dimension table with a full snapshot of its source ``table``.

    Returns one action per row key on either side: insert, update, delete or keep.
    """
    route = build_routes(rules.where(col("source_table") == table))
    map_args = [
        arg
        for field in row_schema(snapshot)
        for arg in (lit(field.name), format_value(col(field.name), field.dataType))
    ]
    source_rows = deduplicate_snapshot(snapshot, key).select(
        lit(table).alias("source_table"),
        col(key).alias("source_key"),
        epoch_seconds("read_at").alias("ts"),
        create_map(*map_args).alias("data"),
    )
    routed = apply_routes(source_rows, route).where("row_key IS NOT NULL")
    snapshot_rows = latest(
        routed.select(*DIMENSION_ROW_KEY, "source_key", "ts", "data"),
        DIMENSION_ROW_KEY,
        ["source_key"],
    )
    action = (
        when(isnull("stored"), "insert")
        .when(isnull("data"), "delete")
        .when(size(diff_payload(col("data"), col("stored"))) == 0, "keep")
        .otherwise("update")
    )
    joined = snapshot_rows.join(
        assemble_rows(cells, route), list(DIMENSION_ROW_KEY), "full"
    )
    return joined.select(*DIMENSION_ROW_KEY, action.alias("action"), "ts", "data")


def apply_refresh(cells: DataFrame, actions: DataFrame) -> DataFrame:
    """Apply refresh actions to one table's ordered cells. Updates preserve unlisted cells."""
    changed = actions.where("action != 'keep'")
    retained_cells = (
        cells.join(changed.drop("ts"), list(DIMENSION_ROW_KEY), "left")
        .where(
            "action IS NULL OR (action = 'update' AND NOT map_contains_key(data, column_name))"
        )
        .select(*cells.columns)
    )
    new_cells = changed.selectExpr(
        *DIMENSION_ROW_KEY, "explode(data) AS (column_name, cell_value)", "ts"
    )
    return retained_cells.unionByName(with_change_order(new_cells))
