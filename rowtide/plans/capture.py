"""Raw layer plans that capture, decode, convert and store the database's binlog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object

from rowtide.functions.json_text import EMPTY_SCHEMA, STRING_MAP
from rowtide.functions.payloads import sorted_entries
from rowtide.jobs.raw_layer import (
    publish_log_changes,
    mirror_database,
    publish_snapshot,
)
from rowtide.operators import binlog
from rowtide.operators.envelopes import read_changes
from rowtide.plans.shop import CHANGE_TOPIC, DATABASE, ShopReader, prepare_bounded_run
from rowtide.runtime.scratch import create_scratch_folder
from rowtide.schemas import DIMENSION_ROW_KEY
from rowtide.sources.topics import FolderTopic, messages_to_log
from rowtide.streaming.archive import LogArchive
from rowtide.streaming.capture import RAW_TOPIC, LogCapture
from rowtide.streaming.sync import LogSync, TableReplica, run_capture_and_sync

PRODUCT_DUMP = binlog.SnapshotSource(DATABASE, "product", "shop_capture", "0.9.1")


def ods_capture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the shop's non-snapshot events unchanged and return the deduplicated raw topic."""
    output_dir, options = prepare_bounded_run(spark)
    topic = FolderTopic(output_dir, RAW_TOPIC)
    LogCapture(DATABASE, topic).run(
        ShopReader(spark, data_dir).stream("binlog_events"), options
    )
    published = binlog.without_repeats(messages_to_log(topic.read(spark), "topic"))
    return published.select("event_no", "topic", col("envelope").alias("value"))


def ods_capture_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the events captured from the whole database without an initial snapshot."""
    log = ShopReader(spark, data_dir).table("binlog_events")
    events = binlog.decode_events(log, before=EMPTY_SCHEMA, after=EMPTY_SCHEMA)
    live_events = events.where(binlog.is_live_event(DATABASE))
    return live_events.select(
        "event_no", "source_db", "source_table", "op", "changed_ms"
    ).distinct()


def ods_to_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the binlog to the raw topic, route its changes and return current dimension rows."""
    shop = ShopReader(spark, data_dir)
    output_dir, options = prepare_bounded_run(spark)
    sync = LogSync(spark, f"{output_dir}/store", DATABASE, shop.final_rules)
    raw_topic = FolderTopic(f"{output_dir}/raw", RAW_TOPIC)
    run_capture_and_sync(shop.stream("binlog_events"), raw_topic, sync, options)
    return sync.rows.read().select(
        *DIMENSION_ROW_KEY, "event_no", "ts", sorted_entries("data").alias("data")
    )


def initial_capture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a typed replica of the product table from a snapshot, then apply binlog changes."""
    shop = ShopReader(spark, data_dir)
    output_dir, options = prepare_bounded_run(spark)
    snapshot = shop.table("product_snapshot")
    replica = TableReplica(
        spark, output_dir, DATABASE, "product", binlog.row_schema(snapshot)
    )
    replica.load_snapshot(snapshot)
    replica.run(shop.stream("binlog_events"), options)
    return replica.read()


def ods_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the binlog as JSON Lines by database, table and day, and return partition stats."""
    output_dir, options = prepare_bounded_run(spark)
    archive = LogArchive(spark, output_dir)
    archive.run(ShopReader(spark, data_dir).stream("binlog_events"), options)
    return archive.inventory()


def binlog_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the binlog into a typed table, flagging malformed rows instead of dropping them."""
    log = binlog.without_repeats(ShopReader(spark, data_dir).table("binlog_events"))
    row_images = {
        "before_image": sorted_entries("before"),
        "after_image": sorted_entries("after"),
    }
    return (
        binlog.decode_events(log)
        .withColumns(row_images)
        .drop("envelope", "before", "after")
    )


def binlog_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product snapshot as snapshot-read envelopes."""
    snapshot = ShopReader(spark, data_dir).table("product_snapshot")
    envelopes = publish_snapshot(snapshot, PRODUCT_DUMP, create_scratch_folder(spark))
    product_id = get_json_object("envelope", "$.after.id").cast("long")
    return envelopes.select(product_id.alias("id"), "envelope")


def ods_to_dim_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert binlog events into change envelopes and read them back as the dimension job would."""
    topic = FolderTopic(create_scratch_folder(spark), CHANGE_TOPIC)
    publish_log_changes(
        ShopReader(spark, data_dir).table("binlog_events"), DATABASE, topic
    )
    changes = read_changes(topic.read(spark), old=STRING_MAP)
    changes = changes.withColumns(
        {"data": sorted_entries("data"), "old": sorted_entries("old")}
    )
    columns = ("source_db", "source_table", "change_type", "ts", "data", "old")
    return messages_to_log(changes, *columns).drop("envelope")


def ods_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current rows of every shop table from the binlog."""
    shop = ShopReader(spark, data_dir)
    rows = mirror_database(
        shop.table("binlog_events"),
        shop.table("routing_rules"),
        DATABASE,
        create_scratch_folder(spark),
    )
    return rows.withColumn("data", sorted_entries("data"))
