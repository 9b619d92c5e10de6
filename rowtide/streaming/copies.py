"""Deduplicate an at-least-once topic to get exactly-once processing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from rowtide.runtime.scratch import cached
from rowtide.schemas import LOG_SCHEMA, POSITION_SCHEMA
from rowtide.sources.datasets import AppendOnlyDataset
from rowtide.sources.keyed_tables import KeyedTable
from rowtide.sources.topics import ORIGIN_COLUMNS, messages_to_log, deduplicate_records
from rowtide.streaming.runner import MicroBatchJob

_DEDUP_KEY = [*ORIGIN_COLUMNS, "key_hash"]


class DeduplicatingJob(MicroBatchJob):
    """Wraps a job so it processes each record once, no matter how far apart duplicates arrive.

    Seen origins are persisted under ``path`` and range-partitioned by offset, so the state survives
    restarts and each batch looks up only its own offset ranges.
    """

    def __init__(self, spark: SparkSession, path: str, job: MicroBatchJob):
        self.name = job.name
        self._job = job
        state_schema = f"{POSITION_SCHEMA}, seq int, key_hash bigint"
        self._seen = KeyedTable(
            spark, path, state_schema, _DEDUP_KEY, ranged_by="msg_offset"
        )

    def process(self, batch_df: DataFrame, token: str) -> None:
        with cached(
            deduplicate_records(batch_df).withColumn("key_hash", xxhash64("msg_key"))
        ) as deduped_df:
            with cached(self._seen.lookup(deduped_df, without=token)) as seen_df:
                new_df = deduped_df.join(seen_df, _DEDUP_KEY, "left_anti")
                self._job.process(new_df.drop("key_hash"), token)
                self._seen.put(new_df, token)


class EventReader(MicroBatchJob):
    """Appends events from a raw topic to a table, writing each batch exactly once."""

    name = "events"

    def __init__(self, spark: SparkSession, path: str):
        self.events = AppendOnlyDataset(spark, f"{path}/events", LOG_SCHEMA)

    def process(self, batch_df: DataFrame, token: str) -> None:
        self.events.append(messages_to_log(batch_df), token)
