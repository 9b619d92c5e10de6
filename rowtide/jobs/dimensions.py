"""Batch jobs that build, repair and export dimension tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, split, when

from rowtide.functions.json_text import STRING_MAP
from rowtide.functions.names import is_safe_name
from rowtide.operators import cells, dimensions
from rowtide.operators.envelopes import CHANGE_TYPES
from rowtide.operators.keyed import latest
from rowtide.operators.rejects import (
    REJECTED,
    filter_accepted,
    rejected,
    build_rejected_column,
)
from rowtide.operators.routing import build_enriched_envelopes, route_changes
from rowtide.operators.rules import (
    build_create_statement,
    includes_key_column,
    build_sink_layouts,
    get_usable_rules,
)
from rowtide.operators.small_side import SmallSide
from rowtide.runtime.scratch import cached, materialize
from rowtide.schemas import (
    CHANGE_ORDER,
    DIMENSION_ROW_KEY,
    MESSAGE_COLUMNS,
    POSITION_COLUMNS,
)
from rowtide.sources.cell_store import CellStore
from rowtide.sources.datasets import Dataset, write_table
from rowtide.sources.dimension_tables import DimensionTables
from rowtide.sources.set_aside import open_rejected_messages
from rowtide.sources.sql_store import SqlStore


def rebuild_dimensions(
    messages: DataFrame, rules: DataFrame, path: str, database: str | None = None
) -> DataFrame:
    """Overwrite all dimension tables with the latest routed row per key, and return the rows.

    The changes are shuffled once and each row is written once.
    """
    spark = messages.sparkSession
    rules = SmallSide(rules).rows
    rejected_column = build_rejected_column(
        when(col("row_key").isNull(), "no_key"), MESSAGE_COLUMNS
    )
    changes = route_changes(messages, rules).select(
        *DIMENSION_ROW_KEY, "source_table", *CHANGE_ORDER, "data", rejected_column
    )
    tables = DimensionTables(spark, path, database)
    with cached(
        latest(changes, [*DIMENSION_ROW_KEY, REJECTED], CHANGE_ORDER)
    ) as latest_changes:
        open_rejected_messages(spark, path).replace(rejected(latest_changes))
        return tables.replace(
            build_sink_layouts(rules),
            filter_accepted(latest_changes).drop(*POSITION_COLUMNS),
        )


def merge_into_store(
    messages: DataFrame,
    rules: DataFrame,
    store: CellStore,
    previous: DataFrame | None = None,
) -> DataFrame:
    """Merge a topic, including deletes and key changes, into the stored or ``previous`` cells."""
    routed = route_changes(messages, rules, types=CHANGE_TYPES, old=STRING_MAP)
    store.replace(
        cells.merge_with_deletes(store.read() if previous is None else previous, routed)
    )
    return store.read()


def refresh_table(
    dump: DataFrame,
    source_table: str,
    rules: DataFrame,
    store: CellStore,
    key_column: str = "id",
) -> DataFrame:
    """Sync the dimension fed by ``source_table`` with its dump, and return the actions applied.

    Only that dimension's partition in the store is read and overwritten.
    """
    table_rules = get_usable_rules(rules).where(col("source_table") == source_table)
    partitions = store.cells.dataset.parts_of(table_rules)
    existing_cells = store.cells.read(partitions)
    actions = materialize(
        cells.plan_refresh_actions(
            dump, source_table, rules, existing_cells, key_column
        )
    )
    store.cells.dataset.replace_parts(
        cells.apply_refresh(existing_cells, actions), also=partitions
    )
    store.tables.refresh()
    return actions


def write_history(messages: DataFrame, rules: DataFrame, path: str) -> DataFrame:
    """Write the SCD Type 2 history of every dimension row, partitioned by sink table."""
    history = dimensions.build_scd2_history(
        route_changes(messages, rules, types=CHANGE_TYPES)
    )
    return write_table(history, path, ["sink_table"])


def write_daily_snapshots(
    messages: DataFrame, rules: DataFrame, first_day: date, last_day: date, path: str
) -> DataFrame:
    """Write end-of-day snapshots by day and sink table, overwriting only the given date range."""
    routed = route_changes(messages, rules, types=CHANGE_TYPES)
    snapshots = dimensions.build_daily_snapshots(routed, first_day, last_day)
    days = (
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    )
    partition_columns = ["day", "sink_table"]
    dataset = Dataset(
        messages.sparkSession,
        path,
        snapshots.schema,
        by=partition_columns,
        part_depth=1,
    )
    dataset.replace_parts(snapshots, also=[f"by_day={day}" for day in days])
    return dataset.read()


def export_envelopes(messages: DataFrame, rules: DataFrame, path: str) -> DataFrame:
    """Write routed changes as JSON Lines by sink table, and as a table with their positions."""
    envelopes = write_table(build_enriched_envelopes(messages, rules), f"{path}/index")
    json_lines = Dataset(
        messages.sparkSession,
        f"{path}/lines",
        "value string",
        by=["sink_table"],
        file_format="text",
        gather=False,
    )
    json_lines.replace(envelopes)
    return envelopes


def sync_external(
    messages: DataFrame,
    rules: DataFrame,
    schema: str,
    path: str,
    store: SqlStore | None = None,
) -> DataFrame:
    """Write upserts for the latest dimension rows to ``path``, and send them to ``store`` if given.

    The upserts are read back from ``path``, so a retried task sends exactly the same statements.
    """
    statements = dimensions.build_upsert_statements(
        route_changes(messages, rules), schema
    )
    upserts = write_table(statements, path)
    if store is not None:
        safe_columns = array_join(
            F.filter(split("sink_columns", ","), is_safe_name), ","
        )
        layouts = build_sink_layouts(rules.withColumn("sink_columns", safe_columns))
        valid_layouts = layouts.where(
            is_safe_name(col("sink_table")) & includes_key_column()
        )
        store.create_tables(
            valid_layouts.select(build_create_statement(schema).alias("ddl"))
        )
        store.send(upserts)
    return upserts
