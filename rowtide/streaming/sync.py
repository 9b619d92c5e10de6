"""Keep stored tables in sync with a change stream.

Each job upserts in source change order rather than arrival order, so late changes and replayed
batches cannot overwrite newer values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import StructType

from rowtide.functions.json_text import EMPTY_SCHEMA
from rowtide.operators.binlog import (
    as_changes,
    decode_events,
    event_versions,
    is_row_event,
    snapshot_versions,
)
from rowtide.operators.cells import drop_superseded_changes, explode_to_cells
from rowtide.operators.envelopes import WRITE_TYPES, decode_envelopes, is_change
from rowtide.operators.keyed import latest
from rowtide.operators.outcomes import ROUTED, classify_messages
from rowtide.operators.rejects import (
    REJECTED,
    filter_accepted,
    rejected,
    build_rejected_column,
)
from rowtide.operators.routing import (
    is_valid_at_arrival_time,
    apply_routes,
    add_row_key_and_prune,
    build_routes,
)
from rowtide.operators.rules import (
    build_rule_versions,
    build_sink_layouts,
    stored_rules,
)
from rowtide.runtime.scratch import cached
from rowtide.schemas import (
    CHANGE_ORDER,
    DIMENSION_ROW_KEY,
    EVENT_ORDER,
    LOG_COLUMNS,
    MESSAGE_COLUMNS,
)
from rowtide.sources.cell_store import CellStore
from rowtide.sources.datasets import Dataset
from rowtide.sources.dimension_tables import (
    DimensionTables,
    ServingViews,
    TableRegistry,
)
from rowtide.sources.keyed_tables import KeyedTable
from rowtide.sources.set_aside import open_rejected_log_rows, open_rejected_messages
from rowtide.sources.topics import Topic, messages_to_log
from rowtide.streaming.capture import LogCapture
from rowtide.streaming.configuration import RuleSource, StepSource, with_table_creation
from rowtide.streaming.runner import MicroBatchJob, RunOptions, run_chained

_ROW_SCHEMA = (
    "sink_table string, row_key string, changed_ms bigint, event_no bigint, ts bigint, "
    "data map<string,string>"
)
_LATEST_VALUE_SQL = f"max_by(data[{{}}], struct({', '.join(EVENT_ORDER)}))"


class CellSync(MicroBatchJob):
    """Upserts the topic's routed changes into a cell store. Never deletes data."""

    name = "sync"

    def __init__(self, store: CellStore, rules: RuleSource):
        self.store = store
        self.set_aside = open_rejected_messages(store.spark, store.path)
        self._rules = with_table_creation(rules, store.tables)

    def process(self, batch_df: DataFrame, token: str) -> None:
        classified_df = classify_messages(batch_df, self._rules())
        outcome = col("outcome")
        reject_reason = when(outcome != ROUTED, outcome).when(
            col("row_key").isNull(), "no_key"
        )
        changes_df = classified_df.where(outcome.isin(ROUTED, "malformed", "no_data"))
        _write_cells(changes_df, reject_reason, self.store, self.set_aside, token)


class TableServer(MicroBatchJob):
    """Keeps a cell store's tables up to date as changes and rule updates arrive.

    Each message is routed by the rules in effect at its ``msg_time``, so results are independent of
    batching and replays. The rule that first creates a table permanently fixes its columns and key.
    Changes keyed by a different column are quarantined.
    """

    name = "serving"

    def __init__(self, store: CellStore, step_source: StepSource):
        self.store = store
        self.set_aside = open_rejected_messages(store.spark, store.path)
        self._steps = with_table_creation(step_source, store.tables, stored_rules)

    def process(self, batch_df: DataFrame, token: str) -> None:
        versions_df = build_rule_versions(self._steps())
        table_keys_df = self.store.tables.definitions.read().selectExpr(
            "sink_table", "key_column AS table_key"
        )
        validity_columns = "from_ms", "to_ms", "is_current"
        routes_df = build_routes(
            versions_df.join(table_keys_df, "sink_table", "left"),
            *validity_columns,
            "table_key",
        ).frame
        join_condition = (
            is_change(WRITE_TYPES)
            & expr("source_table = rule_table")
            & is_valid_at_arrival_time()
        )
        joined_df = (
            decode_envelopes(batch_df)
            .join(
                routes_df.withColumnRenamed("source_table", "rule_table"),
                join_condition,
                "left",
            )
            .where("malformed OR sink_table IS NOT NULL")
        )
        reject_reason = """
            CASE WHEN malformed THEN 'malformed'
                 WHEN row_key IS NULL THEN 'no_key'
                 WHEN key_column != table_key THEN 'other_key' END"""
        _write_cells(
            add_row_key_and_prune(joined_df),
            expr(reject_reason),
            self.store,
            self.set_aside,
            token,
        )


class LogSync(MicroBatchJob):
    """Routes database log events and stores each row's latest image, partitioned by sink table.

    If ``served_in`` names a catalog database, the tables can be queried there by name and reflect
    each batch immediately.
    """

    name = "dimensions"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        database: str,
        rules: RuleSource,
        served_in: str | None = None,
    ):
        self.rows = KeyedTable(
            spark,
            f"{path}/rows",
            _ROW_SCHEMA,
            DIMENSION_ROW_KEY,
            order=EVENT_ORDER,
            by=["sink_table"],
        )
        self.set_aside = open_rejected_log_rows(spark, path)
        self.database = database
        self._rules = rules
        self._tables = TableRegistry(spark, path)
        if served_in:
            self._tables = ServingViews(
                path, served_in, self.rows.dataset, _LATEST_VALUE_SQL.format
            )
            self._rules = with_table_creation(rules, self._tables)

    def process(self, batch_df: DataFrame, token: str) -> None:
        events_df = as_changes(
            decode_events(batch_df, before=EMPTY_SCHEMA), data=col("after")
        )
        reject_reason = """
            CASE WHEN malformed THEN 'malformed'
                 WHEN NOT is_row THEN 'no_row'
                 WHEN row_key IS NULL THEN 'no_key' END"""
        rejected_column = build_rejected_column(expr(reject_reason), LOG_COLUMNS)
        changes_df = (
            apply_routes(events_df, build_routes(self._rules()), "left")
            .withColumn("is_row", is_row_event(self.database))
            .where("NOT is_row OR (op IN ('c', 'u') AND sink_table IS NOT NULL)")
            .select(*DIMENSION_ROW_KEY, *EVENT_ORDER, "ts", "data", rejected_column)
        )
        with cached(
            latest(changes_df, [*DIMENSION_ROW_KEY, REJECTED], EVENT_ORDER)
        ) as latest_df:
            self.set_aside.append(rejected(latest_df), token)
            self.rows.put(filter_accepted(latest_df), token)
        self._tables.refresh()

    def publish(self, tables: DimensionTables) -> None:
        """Materialize the rows as plain tables, using the columns listed in the current rules."""
        with cached(self.rows.read().select(*DIMENSION_ROW_KEY, "data")) as rows_df:
            tables.replace(build_sink_layouts(self._rules()), rows_df)


def run_capture_and_sync(
    log_df: DataFrame, raw_topic: Topic, sync: LogSync, options: RunOptions
) -> None:
    """Capture a log into the raw topic and sync dimensions from it. Stages resume independently."""
    capture = LogCapture(sync.database, raw_topic)
    stages = {capture.name: capture.writer(log_df)}
    stages[sync.name] = sync.writer(
        messages_to_log(raw_topic.stream(log_df.sparkSession))
    )
    run_chained(stages, options)


class TableReplica(MicroBatchJob):
    """Maintains a typed table replica from an initial snapshot plus inserts, updates and deletes.

    Deleted keys are kept as tombstones so that a late update cannot restore a deleted row.
    """

    name = "replica"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        database: str,
        table: str,
        schema: StructType,
        key: str = "id",
    ):
        self.set_aside = open_rejected_log_rows(spark, path)
        self._database = database
        self._table = table
        self._schema = schema
        self._key = key
        state_schema = (
            f"{schema.toDDL()}, deleted boolean, changed_ms bigint, event_no bigint"
        )
        self._versions = KeyedTable(
            spark, f"{path}/rows", state_schema, [key], order=EVENT_ORDER
        )

    def load_snapshot(self, snapshot_df: DataFrame) -> None:
        """Bootstrap from a snapshot with a ``read_at`` column, unless the job has already run."""
        self._versions.seed(snapshot_versions(snapshot_df, self._key))

    def process(self, batch_df: DataFrame, token: str) -> None:
        versions_df = event_versions(
            batch_df, self._database, self._table, self._schema, self._key
        )
        with cached(
            latest(versions_df, [self._key, REJECTED], EVENT_ORDER)
        ) as latest_df:
            self.set_aside.append(rejected(latest_df), token)
            self._versions.put(filter_accepted(latest_df), token)

    def read(self) -> DataFrame:
        """Return the current rows with the ``event_no`` that wrote each (null for snapshot rows)."""
        return (
            self._versions.read()
            .where("NOT deleted")
            .select(*self._schema.names, "event_no")
        )


def _write_cells(
    changes_df: DataFrame,
    reject_reason: Column,
    store: CellStore,
    quarantine: Dataset,
    token: str,
) -> None:
    """Upsert routed changes whose ``reject_reason`` is null and quarantine the rest."""
    flagged_df = changes_df.select(
        *DIMENSION_ROW_KEY,
        *CHANGE_ORDER,
        "data",
        build_rejected_column(reject_reason, MESSAGE_COLUMNS),
    )
    with cached(drop_superseded_changes(flagged_df, REJECTED)) as latest_df:
        quarantine.append(rejected(latest_df), token)
        store.upsert(explode_to_cells(filter_accepted(latest_df)), token)
