"""Raw layer: publish every live change event from one database to a topic, unchanged."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from rowtide.functions.json_text import EMPTY_SCHEMA
from rowtide.operators.binlog import decode_events, is_live_event
from rowtide.runtime.files import HadoopFolder
from rowtide.runtime.scratch import cached
from rowtide.sources.topics import (
    LIVE_LANE,
    Topic,
    messages_to_log,
    with_log_positions,
    build_records,
)
from rowtide.streaming.runner import MicroBatchJob, RunOptions, run

RAW_TOPIC = "ODS_DATA_TOPIC"


def build_capture_records(log_df: DataFrame, database: str) -> DataFrame:
    """Build records for the database's non-snapshot events and dead-letter any malformed rows."""
    events_df = decode_events(log_df, before=EMPTY_SCHEMA, after=EMPTY_SCHEMA)
    is_malformed = col("malformed")
    captured_df = with_log_positions(
        events_df.where(is_malformed | is_live_event(database))
    )
    return build_records(
        captured_df, col("envelope"), reason=when(is_malformed, "malformed")
    )


class LogCapture(MicroBatchJob):
    """Captures a streaming change log with at-least-once delivery and no deduplication.

    If ``console`` is set, every published event is also printed without rereading the log.
    """

    name = "capture"

    def __init__(self, database: str, topic: Topic, console: bool = False):
        self._database = database
        self._topic = topic
        self._console = console

    def skip_history(self, log_df: DataFrame, options: RunOptions) -> None:
        """Advance a new checkpoint to the current end of the log before its first run.

        No data is read. Later calls are no-ops, so a restart never skips events, even if the first
        run never completed a batch.
        """
        checkpoint = HadoopFolder(log_df.sparkSession, options.checkpoint)
        start_marker = f"{self.name}-skipping"
        done_marker = f"{self.name}-skipped"
        if checkpoint.find(done_marker) or (
            checkpoint.find(self.name) and not checkpoint.find(start_marker)
        ):
            return
        checkpoint.make(start_marker)
        noop_writer = log_df.writeStream.foreachBatch(lambda batch_df, batch_id: None)
        run({self.name: noop_writer}, replace(options, drain=True))
        checkpoint.make(done_marker)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        self._topic.create(stream_df.sparkSession)
        return super().writer(stream_df)

    def process(self, batch_df: DataFrame, token: str) -> None:
        records_df = build_capture_records(batch_df, self._database)
        if not self._console:
            self._topic.send(records_df)
            return
        with cached(records_df):
            self._topic.send(records_df)
            # Fetch one partition at a time so the whole batch need not fit in driver memory.
            for event in messages_to_log(
                records_df.where(col("lane") == LIVE_LANE)
            ).toLocalIterator():
                print(event.event_no, event.envelope, sep="\t")
