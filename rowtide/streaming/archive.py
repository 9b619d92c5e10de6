"""Archive the raw change log by database, table and day so that any partition can be replayed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length

from rowtide.functions.json_text import EMPTY_SCHEMA
from rowtide.functions.times import epoch_to_date, floor_div
from rowtide.operators.binlog import decode_events, without_repeats
from rowtide.schemas import LOG_COLUMNS, LOG_SCHEMA
from rowtide.sources.datasets import Dataset
from rowtide.streaming.runner import MicroBatchJob, RunOptions

PARTITION_COLUMNS = ("source_db", "source_table", "day")

_SCHEMA = (
    f"{LOG_SCHEMA}, malformed boolean, source_db string, source_table string, day date"
)


class LogArchive(MicroBatchJob):
    """Archives events as JSON Lines with unchanged envelopes, storing malformed rows separately.

    Each batch appends files to partitions by event date. Every ``compact_after`` batches, and at
    the end of a run, partitions with new data are compacted and deduplicated.
    """

    name = "archive"

    def __init__(self, spark: SparkSession, path: str, compact_after: int = 72):
        self._rows = Dataset(
            spark,
            path,
            _SCHEMA,
            by=["malformed", *PARTITION_COLUMNS],
            file_format="json",
        )
        self._compact_after = compact_after

    def process(self, batch_df: DataFrame, token: str) -> None:
        events_df = decode_events(
            without_repeats(batch_df), before=EMPTY_SCHEMA, after=EMPTY_SCHEMA
        )
        self._rows.append(
            events_df.withColumn("day", epoch_to_date(floor_div("changed_ms", 1000))),
            token,
        )
        self._rows.compact(without_repeats, self._compact_after)

    def run(self, stream_df: DataFrame, options: RunOptions) -> None:
        super().run(stream_df, options)
        self._rows.compact(without_repeats)

    def events(self, partitions_df: DataFrame | None = None) -> DataFrame:
        """Read all archived events, or those matching ``partitions_df`` on ``PARTITION_COLUMNS``."""
        if partitions_df is None:
            return self._read("by_malformed=false/")
        partitions = self._rows.parts_of(
            partitions_df.withColumn("malformed", lit(False))
        )
        return self._rows.read(parts=partitions).drop("malformed")

    def set_aside(self) -> DataFrame:
        """Read the malformed change log rows."""
        return self._read("by_malformed=true/").select(*LOG_COLUMNS)

    def inventory(self) -> DataFrame:
        """Return the event count, ``event_no`` range and total envelope bytes per partition."""
        return (
            self.events()
            .groupBy(*PARTITION_COLUMNS)
            .agg(
                count("*").alias("events"),
                F.min("event_no").alias("first_event_no"),
                F.max("event_no").alias("last_event_no"),
                F.sum(octet_length("envelope")).alias("envelope_bytes"),
            )
        )

    def _read(self, prefix: str) -> DataFrame:
        partitions = {
            partition
            for partition in self._rows.parts()
            if partition.startswith(prefix)
        }
        return self._rows.read(parts=partitions).drop("malformed")
