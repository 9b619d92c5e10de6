"""Batch jobs that process a database's change log and table dumps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from rowtide.operators import binlog
from rowtide.operators.keyed import latest
from rowtide.operators.rejects import (
    REJECTED,
    filter_accepted,
    rejected,
    build_rejected_column,
)
from rowtide.operators.rules import key_column
from rowtide.operators.small_side import SmallSide
from rowtide.runtime.scratch import cached
from rowtide.schemas import EVENT_ORDER, LOG_COLUMNS
from rowtide.sources.datasets import Dataset, write_table
from rowtide.sources.set_aside import open_rejected_log_rows
from rowtide.sources.topics import Topic, with_log_positions, build_records


def publish_snapshot(
    dump: DataFrame, source: binlog.SnapshotSource, path: str
) -> DataFrame:
    """Write a dump as JSON Lines of snapshot-read envelopes to bootstrap log consumers."""
    envelope = binlog.snapshot_envelope(binlog.row_schema(dump).names, source)
    json_lines = Dataset(dump.sparkSession, path, "envelope string", file_format="text")
    json_lines.replace(
        binlog.deduplicate_snapshot(dump, source.key).select(envelope.alias("envelope"))
    )
    return json_lines.read()


def publish_log_changes(change_log: DataFrame, database: str, target: Topic) -> None:
    """Publish a log's row events as change envelopes, and send other rows to dead-letter lanes."""
    envelopes = binlog.to_change_envelopes(binlog.without_repeats(change_log), database)
    target.send(
        build_records(with_log_positions(envelopes), col("value"), reason=col("reason"))
    )


def mirror_database(
    change_log: DataFrame, rules: DataFrame, database: str, path: str
) -> DataFrame:
    """Rebuild the current state of every table in a database from its log, applying deletes.

    Each table's primary key comes from its rule, even an unusable one, and defaults to ``id``.
    """
    events = binlog.decode_events(change_log).where(
        col("malformed") | binlog.is_row_event(database)
    )
    primary_keys = SmallSide(rules.select("source_table", "sink_pk")).frame
    row_id = binlog.row_image()[key_column()]
    reject_reason = when(col("malformed"), "malformed").when(row_id.isNull(), "no_key")
    versions = events.join(primary_keys, "source_table", "left").select(
        "source_table",
        row_id.alias("row_id"),
        "event_no",
        "changed_ms",
        when(col("op") != "d", col("after")).alias("data"),
        build_rejected_column(reject_reason, LOG_COLUMNS),
    )
    with cached(
        latest(versions, ["source_table", "row_id", REJECTED], EVENT_ORDER)
    ) as latest_versions:
        open_rejected_log_rows(change_log.sparkSession, path).replace(
            rejected(latest_versions)
        )
        return write_table(
            filter_accepted(latest_versions).dropna(subset="data"),
            f"{path}/rows",
            ["source_table"],
        )
