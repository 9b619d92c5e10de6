"""Change topic statistics whose memory use and shuffle size do not grow with message count."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from rowtide.functions.json_text import EMPTY_SCHEMA
from rowtide.functions.times import epoch_millis, is_valid_epoch
from rowtide.operators.envelopes import (
    ID_ONLY_SCHEMA,
    DML_TYPES,
    filter_keyed_changes,
    read_changes,
)
from rowtide.operators.small_side import SmallSide

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
KEY_BUCKETS = 2048


def estimate_distinct_rows(messages: DataFrame) -> DataFrame:
    """Count changes and estimate distinct rows per table and day; a null day is the table total."""
    table_key = ["source_db", "source_table"]
    daily_sketches = (
        filter_keyed_changes(read_changes(messages, data=ID_ONLY_SCHEMA))
        .groupBy(*table_key, _arrival_day())
        .agg(
            count("*").alias("changes"),
            hll_sketch_agg(xxhash64("row_id"), SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        daily_sketches.withColumn("day", explode(array("day", lit(None))))
        .groupBy(*table_key, "day")
        .agg(
            F.sum("changes").alias("changes"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_rows"),
        )
    )


def estimate_lag_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate quantiles of the lag from database change to topic arrival, per table and day."""
    changes = read_changes(messages, types=DML_TYPES, data=EMPTY_SCHEMA).where(
        is_valid_epoch(col("ts"))
    )
    lag_ms = epoch_millis("msg_time") - col("ts") * 1000
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = percentile_approx("lag", list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        changes.withColumn("lag", lag_ms)
        .groupBy("source_table", _arrival_day())
        .agg(
            count("*").alias("changes"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
            F.max("lag").alias("max_ms"),
        )
    )


def find_hot_keys(messages: DataFrame, min_percent: int = 1) -> DataFrame:
    """Find keys with at least ``min_percent`` of their partition's keyed messages, with counts.

    The first pass counts messages per hash bucket. A hot key's bucket must also be hot, so the
    second pass counts only the keys in those few buckets, and most keys are never shuffled.
    """
    bucket = pmod(xxhash64("msg_key"), lit(KEY_BUCKETS)).alias("bucket")
    keyed_messages = messages.dropna(subset="msg_key").select(
        "msg_partition", "msg_key", bucket
    )
    is_hot = col("messages") * 100 >= col("partition_messages") * min_percent
    partition_total = F.sum("messages").over(Window.partitionBy("msg_partition"))
    hot_buckets = (
        keyed_messages.groupBy("msg_partition", "bucket")
        .agg(count("*").alias("messages"))
        .withColumn("partition_messages", partition_total)
        .where(is_hot)
        .drop("messages")
    )
    return (
        keyed_messages.join(SmallSide(hot_buckets).frame, ["msg_partition", "bucket"])
        .groupBy("msg_partition", "msg_key", "partition_messages")
        .agg(count("*").alias("messages"))
        .where(is_hot)
        .select("msg_partition", "msg_key", "messages", "partition_messages")
    )


def _arrival_day() -> Column:
    return expr("date(msg_time) AS day")
