"""Monitoring jobs for the change topic. Results are independent of micro-batch boundaries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rowtide.functions.times import SECONDS_PER_HOUR
from rowtide.operators import traffic
from rowtide.operators.continuity import (
    TRANSACTION_PART_SCHEMA,
    TRANSACTION_SCHEMA,
    extract_transaction_parts,
    get_transaction_status,
)
from rowtide.operators.rejects import filter_accepted, rejected
from rowtide.runtime.scratch import cached
from rowtide.sources.datasets import Dataset
from rowtide.sources.keyed_tables import KeyedTable
from rowtide.sources.set_aside import open_rejected_messages
from rowtide.streaming.runner import MicroBatchJob

_INACTIVITY_SCHEMA = (
    "source_table string, silent_from timestamp_ntz, silent_until timestamp_ntz"
)


class WindowedChangeCountMonitor(MicroBatchJob):
    """Counts changes per table and event-time window, quarantining those that arrive too late."""

    name = "traffic"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_seconds: int = 300,
        allowed_lateness: int = SECONDS_PER_HOUR,
    ):
        self.counts = KeyedTable(
            spark,
            f"{path}/counts",
            traffic.WINDOW_SCHEMA,
            traffic.WINDOW_KEY,
            merge=traffic.add_counts,
        )
        self.set_aside = open_rejected_messages(spark, path)
        self._width = window_seconds
        self._allowed_delay = allowed_lateness

    def process(self, batch_df: DataFrame, token: str) -> None:
        with cached(
            traffic.count_changes_by_window(batch_df, self._width, self._allowed_delay)
        ) as counts_df:
            self.set_aside.append(rejected(counts_df), token)
            self.counts.put(filter_accepted(counts_df), token)


class TransactionMonitor(MicroBatchJob):
    """Reassembles source transactions across partitions and reports which appear complete.

    State is range-partitioned by transaction ID, so each batch touches only a few ranges.
    """

    name = "transactions"

    def __init__(self, spark: SparkSession, path: str):
        make_table = partial(KeyedTable, spark, ranged_by="xid")
        self._parts = make_table(
            f"{path}/parts", TRANSACTION_PART_SCHEMA, ["xid", "digest"]
        )
        # A transaction's change count only grows, so the highest count marks its latest status.
        self._status = make_table(
            f"{path}/status", TRANSACTION_SCHEMA, ["xid"], order=["changes"]
        )

    def process(self, batch_df: DataFrame, token: str) -> None:
        self._parts.upsert(extract_transaction_parts(batch_df), token)
        with self._parts.transition(token, ["xid"]) as (_, parts_df):
            self._status.put(get_transaction_status(parts_df), token)

    def read(self) -> DataFrame:
        """Return the status of every transaction seen so far."""
        return self._status.read()


class InactivityMonitor(MicroBatchJob):
    """Reports periods longer than ``max_gap_seconds`` in which no changes arrive for a table.

    Spark's state store keeps each table's first and last arrival time per window of that length.
    """

    name = "silences"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        database: str,
        max_gap_seconds: int = 2 * SECONDS_PER_HOUR,
    ):
        self.report = Dataset(spark, f"{path}/silences", _INACTIVITY_SCHEMA)
        self._database = database
        self._longest_pause = max_gap_seconds

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        spans_df = traffic.compute_arrival_spans(
            stream_df, self._database, self._longest_pause
        )
        return super().writer(spans_df).outputMode("complete")

    def process(self, batch_df: DataFrame, token: str) -> None:
        # Spark commits state only if the batch is fully consumed, so a replay must not skip it.
        with cached(batch_df) as spans_df:
            self.report.replace(
                traffic.find_arrival_gaps(spans_df, self._longest_pause)
            )
