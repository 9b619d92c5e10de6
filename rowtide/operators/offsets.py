"""Consumer group offsets: committed positions, lag, rewinds and replay offsets."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    get,
    length,
    sort_array,
    struct,
    zeroifnull,
)

from rowtide.functions.json_text import EMPTY_SCHEMA
from rowtide.operators.envelopes import read_changes
from rowtide.operators.keyed import latest
from rowtide.operators.small_side import SmallSide
from rowtide.operators.timeline import Timeline, last_before
from rowtide.runtime.scratch import materialize

_PARTITION_KEY = ["topic", "msg_partition"]


def positions(commits: DataFrame) -> DataFrame:
    """Return the latest commit per group and partition, even if it is a rewind.

    Ties on commit time resolve to the highest offset.
    """
    return latest(
        commits, ["group_id", *_PARTITION_KEY], ["committed_at", "next_offset"]
    )


def get_unread_messages(messages: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Return messages at or after one group's offsets; partitions without one are read in full."""
    offset_lookup = SmallSide(
        start_offsets.select("msg_partition", "next_offset")
    ).frame
    return (
        messages.join(offset_lookup, "msg_partition", "left")
        .where("next_offset IS NULL OR msg_offset >= next_offset")
        .drop("next_offset")
    )


def compute_consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the count, bytes and oldest arrival time of unread messages per group and partition.

    ``messages`` must have a ``topic`` column. Offsets have gaps, so lag is measured by counting
    messages. Each is counted once, in the segment starting at the highest committed offset at or
    below its own. A group's lag is the sum of the segments from its committed offset onward.
    """
    committed_offsets = positions(commits).drop("committed_at")
    boundaries = committed_offsets.groupBy(*_PARTITION_KEY).agg(
        collect_set("next_offset").alias("marks")
    )
    segment_start = array_max(
        F.filter("marks", lambda offset: offset <= col("msg_offset"))
    )
    segments = (
        messages.select(
            *_PARTITION_KEY, "msg_offset", "msg_time", length("msg_value").alias("size")
        )
        .join(SmallSide(boundaries).frame, _PARTITION_KEY, "left")
        .groupBy(*_PARTITION_KEY, segment_start.alias("start"))
        .agg(
            count("*").alias("messages"),
            F.sum("size").alias("size"),
            F.min("msg_time").alias("oldest"),
        )
    )
    backlog_window = Window.partitionBy(*_PARTITION_KEY).orderBy(desc("start"))
    backlog = struct(
        "start",
        F.sum("messages").over(backlog_window).alias("messages"),
        F.sum("size").over(backlog_window).alias("size"),
        F.min("oldest").over(backlog_window).alias("oldest"),
    )
    partition_backlogs = (
        segments.select(*_PARTITION_KEY, backlog.alias("tail"))
        .groupBy(*_PARTITION_KEY)
        .agg(sort_array(collect_list("tail")).alias("tails"))
    )
    next_offset = col("next_offset")
    lag = get(
        F.filter(
            "tails", lambda entry: next_offset.isNull() | (entry.start >= next_offset)
        ),
        0,
    )
    return (
        partition_backlogs.join(commits.select("group_id", "topic").distinct(), "topic")
        .join(committed_offsets, ["group_id", *_PARTITION_KEY], "left")
        .select(
            "group_id",
            *_PARTITION_KEY,
            next_offset,
            zeroifnull(lag["messages"]).alias("unread"),
            zeroifnull(lag["size"]).alias("unread_bytes"),
            lag["oldest"].alias("oldest_unread"),
        )
    )


def find_offset_rewinds(commits: DataFrame) -> DataFrame:
    """Find commits that moved a group's offset backwards, causing it to reprocess messages."""
    consumer_key = ["group_id", *_PARTITION_KEY]
    deduped_commits = commits.groupBy(*consumer_key, "committed_at").agg(
        F.max("next_offset").alias("to_offset")
    )
    return (
        Timeline.of(materialize(deduped_commits), consumer_key, ["committed_at"])
        .scan(from_offset=last_before(col("to_offset")))
        .rows.where("to_offset < from_offset")
        .select(*consumer_key, "committed_at", "from_offset", "to_offset")
    )


def find_replay_offsets(messages: DataFrame, since: datetime) -> DataFrame:
    """Find each partition's starting offset for replaying all changes made at or after ``since``.

    Brokers only look up offsets by arrival time, which misses changes whose event time is ahead
    of their arrival time.
    """
    return (
        read_changes(messages, since=since, data=EMPTY_SCHEMA)
        .groupBy("msg_partition")
        .agg(F.min("msg_offset").alias("next_offset"), count("*").alias("changes"))
    )
