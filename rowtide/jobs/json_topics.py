"""Batch jobs that convert between typed tables and topics of JSON messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    spark_partition_id,
    unix_millis,
)

from rowtide.functions.times import SECONDS_PER_DAY
from rowtide.operators.changelogs import (
    Changelog,
    compact,
    get_latest_updates,
    get_live_rows,
)
from rowtide.operators.json_tables import encode_row
from rowtide.operators.rejects import rejected
from rowtide.runtime.scratch import cached
from rowtide.sources.datasets import write_table
from rowtide.sources.set_aside import open_rejected_messages
from rowtide.sources.topics import Topic, build_records

# Far above a task's throughput, so the offset ranges of two publish runs never overlap.
_OFFSETS_PER_MILLISECOND = 2**20


def publish_table(df: DataFrame, target: Topic) -> None:
    """Publish each row, including duplicates, as one JSON message.

    Table rows have no source position, so one is generated: each task is a partition, and its
    offsets start from the publish time, so that a later run continues the same partitions.
    """
    row_number = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    base_offset = unix_millis(current_timestamp()) * _OFFSETS_PER_MILLISECOND
    messages = df.select(
        spark_partition_id().alias("msg_partition"),
        (base_offset + row_number).alias("msg_offset"),
        encode_row(df.columns).alias("value"),
    )
    target.send(build_records(messages, col("value")))


def materialize_changelog(
    messages: DataFrame, changelog: Changelog, path: str
) -> DataFrame:
    """Write a keyed changelog as a table with the latest value and ``msg_time`` for each key."""
    with cached(get_latest_updates(messages, changelog)) as updates:
        open_rejected_messages(messages.sparkSession, path).replace(rejected(updates))
        return write_table(
            get_live_rows(updates, changelog, "msg_time"), f"{path}/rows"
        )


def compact_changelog(
    messages: DataFrame, path: str, tombstone_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Write a compacted copy of a stored keyed changelog, partitioned by ``msg_partition``."""
    return write_table(compact(messages, tombstone_seconds), path, ["msg_partition"])
