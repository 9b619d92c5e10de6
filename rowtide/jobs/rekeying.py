"""Republish a stored change topic so that each row's changes are ordered within one partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rowtide.functions.json_text import to_compact_json
from rowtide.operators.envelopes import decode_envelopes, is_change
from rowtide.operators.rules import key_column
from rowtide.operators.small_side import SmallSide
from rowtide.operators.timeline import Timeline, count_before
from rowtide.runtime.scratch import staged_briefly
from rowtide.schemas import CHANGE_ORDER, POSITION_COLUMNS
from rowtide.sources.topics import OUTPUT_POSITION_COLUMNS, Topic, build_records

UNKEYED = "unkeyed"


def republish_by_row_key(
    messages: DataFrame, rules: DataFrame, target: Topic, partitions: int = 12
) -> None:
    """Publish each change keyed by its database, table and primary key.

    Each table's primary key comes from its rule, even an unusable one, and defaults to ``id``.
    Messages without a row key go unchanged to the ``unkeyed`` lane. Messages already in the target
    are skipped, so reruns are idempotent; new changes are appended after all existing ones.

    Offsets come from one range-partitioned sort of all changes, which avoids skew from hot keys.
    """
    if partitions < 1:
        raise ValueError("a topic needs at least one partition")
    spark = messages.sparkSession
    target.create(spark)
    published = target.read_placed(spark)
    (base_offset,) = published.select(zeroifnull(F.max("out_offset") + 1)).first()
    processed = published.select(*POSITION_COLUMNS).union(
        target.read(spark, UNKEYED).select(*POSITION_COLUMNS)
    )
    unprocessed = messages.join(processed, list(POSITION_COLUMNS), "left_anti")
    with staged_briefly(_with_row_keys(unprocessed, rules)) as staged:
        rekeyed = (
            staged.where("row_key IS NOT NULL")
            .repartitionByRange(*CHANGE_ORDER)
            .sortWithinPartitions(*CHANGE_ORDER)
            .withColumns(
                {
                    "msg_key": col("row_key").cast("binary"),
                    "out_partition": pmod(xxhash64("row_key"), lit(partitions)),
                    "out_offset": monotonically_increasing_id() + base_offset,
                }
            )
        )
        output = rekeyed.unionByName(
            staged.where("row_key IS NULL"), allowMissingColumns=True
        )
        reason = when(isnull("row_key"), UNKEYED)
        target.send_placed(
            build_records(
                output, col("msg_value"), *OUTPUT_POSITION_COLUMNS, reason=reason
            )
        )


def with_key_sequence(records: DataFrame) -> DataFrame:
    """Add ``key_seq``, a 1-based sequence number per key in offset order, to stored topic records."""
    timeline = Timeline.of(records, ["msg_key"], ["out_offset"])
    sequenced = timeline.scan(key_seq=count_before(lit(True)))
    return sequenced.rows.withColumn("key_seq", col("key_seq") + 1)


def _with_row_keys(messages: DataFrame, rules: DataFrame) -> DataFrame:
    primary_key = col("data")[key_column()]
    composite_key = struct(
        expr("source_db AS database"),
        expr("source_table AS table"),
        primary_key.alias("key"),
    )
    is_keyed = is_change() & isnotnull("source_db") & primary_key.isNotNull()
    return (
        decode_envelopes(messages)
        .join(
            SmallSide(rules.select("source_table", "sink_pk")).frame,
            "source_table",
            "left",
        )
        .withColumn("row_key", when(is_keyed, to_compact_json(composite_key)))
        .select(*CHANGE_ORDER, "msg_time", "msg_key", "msg_value", "row_key")
    )
