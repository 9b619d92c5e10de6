"""Plans that move data between topics and tables: as text, as JSON rows and as keyed changelogs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object, lit

from rowtide.jobs.json_topics import (
    compact_changelog,
    materialize_changelog,
    publish_table,
)
from rowtide.jobs.rekeying import with_key_sequence, republish_by_row_key
from rowtide.operators import changelogs, json_tables, offsets
from rowtide.operators.changelogs import Changelog
from rowtide.operators.rejects import filter_accepted
from rowtide.plans.shop import (
    CART_TOPIC,
    CHANGE_TOPIC,
    DATABASE,
    PRODUCT_SCHEMA,
    ShopReader,
    prepare_bounded_run,
)
from rowtide.runtime.scratch import create_scratch_folder
from rowtide.schemas import POSITION_COLUMNS
from rowtide.sources.topics import ORIGIN_COLUMNS, OUTPUT_POSITION_COLUMNS, FolderTopic
from rowtide.streaming import relays
from rowtide.streaming.changelogs import (
    CART_LINE_CHANGELOG,
    WIDE_LINE_CHANGELOG,
    CartTotals,
    PurchaseJoin,
    RetractionGenerator,
)
from rowtide.streaming.feeds import Deduplicator
from rowtide.streaming.group_reader import GroupReader

MEMBER_CHANGELOG = Changelog(
    "id bigint, nickname string, tier string, points bigint", keys=("id",)
)
PRODUCT_CHANGELOG = Changelog(PRODUCT_SCHEMA, keys=("id",))

REPLAY_SINCE = datetime(2025, 3, 15)


def kafka_value_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode change topic values as strings: empty for a null value, null for invalid UTF-8."""
    messages = ShopReader(spark, data_dir).table("dim_topic")
    return messages.select(*POSITION_COLUMNS, json_tables.message_text().alias("value"))


def exactly_once_relay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every text message of the change topic to another topic exactly once."""
    output_dir, options = prepare_bounded_run(spark)
    target = FolderTopic(output_dir, "RELAY_TOPIC")
    relays.run_relay(ShopReader(spark, data_dir).stream("dim_topic"), target, options)
    value = col("msg_value").cast("string").alias("value")
    return target.read(spark).select(*POSITION_COLUMNS, "topic", value)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate change topic messages written by an at-least-once producer."""
    output_dir, options = prepare_bounded_run(spark)
    job = Deduplicator(spark, output_dir)
    job.run(ShopReader(spark, data_dir).stream("dim_topic"), options)
    return job.read()


def topic_db_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change topic into a typed table and register it as ``topic_db``."""
    output_dir, options = prepare_bounded_run(spark)
    table = relays.ChangelogTable(spark, output_dir)
    table.run(ShopReader(spark, data_dir).stream("dim_topic"), options)
    return table.register()


def topic_rekey_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the changes by row key into 12 partitions, and read the records back."""
    target = FolderTopic(create_scratch_folder(spark), "KEYED_TOPIC")
    republish_by_row_key(
        *ShopReader(spark, data_dir).topic_and_rules(), target, partitions=12
    )
    return with_key_sequence(target.read_placed(spark)).selectExpr(
        *POSITION_COLUMNS,
        "string(msg_key) AS out_key",
        "key_seq",
        *OUTPUT_POSITION_COLUMNS,
        "string(msg_value) AS value",
    )


def kafka_json_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the entire cart topic as a typed table, one row per JSON value."""
    messages = ShopReader(spark, data_dir).table("cart_topic")
    return filter_accepted(
        json_tables.decode_rows(messages, CART_LINE_CHANGELOG.schema)
    )


def json_table_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cart topic as a typed table from the ``cart_reader`` group's committed offsets."""
    shop = ShopReader(spark, data_dir)
    output_dir, options = prepare_bounded_run(spark)
    commits = shop.table("group_offsets")
    reader = GroupReader(
        spark,
        output_dir,
        "cart_reader",
        CART_TOPIC,
        CART_LINE_CHANGELOG.schema,
        commits,
    )
    reader.run(shop.stream("cart_topic"), options)
    return reader.rows.read()


def json_table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every row of the product snapshot as a JSON message, and read the messages back."""
    topic = FolderTopic(create_scratch_folder(spark), "PRODUCT_TOPIC")
    publish_table(ShopReader(spark, data_dir).table("product_snapshot"), topic)
    value = col("msg_value").cast("string")
    key = get_json_object(value, "$.id").cast("long")
    return topic.read(spark).select(key.alias("id"), value.alias("value"))


def upsert_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the product table's changes as keyed changelog messages."""
    messages = ShopReader(spark, data_dir).table("dim_topic")
    return _decode_keys_and_values(
        changelogs.encode_changes(messages, DATABASE, "product", PRODUCT_CHANGELOG)
    )


def upsert_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the member table's changes as a keyed changelog, and read the messages back."""
    output_dir, options = prepare_bounded_run(spark)
    target = FolderTopic(output_dir, "MEMBER_TOPIC")
    messages = ShopReader(spark, data_dir).stream("dim_topic")
    relays.run_upsert_publish(
        messages, DATABASE, "member", MEMBER_CHANGELOG, target, options
    )
    return _decode_keys_and_values(target.read(spark))


def upsert_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the current cart lines from the keyed cart topic."""
    messages = ShopReader(spark, data_dir).table("cart_topic")
    return materialize_changelog(
        messages, CART_LINE_CHANGELOG, create_scratch_folder(spark)
    )


def upsert_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the cart topic to a retract stream of inserts, before/after images and deletes."""
    output_dir, options = prepare_bounded_run(spark)
    job = RetractionGenerator(spark, output_dir, CART_LINE_CHANGELOG)
    job.run(ShopReader(spark, data_dir).stream("cart_topic"), options)
    return job.output.read()


def upsert_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the cart topic to the latest message per key, retaining tombstones for one day."""
    messages = ShopReader(spark, data_dir).table("cart_topic")
    return compact_changelog(messages, create_scratch_folder(spark))


def stream_upsert_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running cart totals per product, retracting replaced and deleted lines."""
    output_dir, options = prepare_bounded_run(spark)
    job = CartTotals(spark, output_dir)
    job.run(ShopReader(spark, data_dir).stream("cart_topic"), options)
    return job.read()


def stream_purchase_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish lines joined with their purchase and payments, and read that changelog as a table."""
    output_dir, options = prepare_bounded_run(spark)
    target = FolderTopic(f"{output_dir}/topic", "PURCHASE_LINE_TOPIC")
    job = PurchaseJoin(spark, output_dir, DATABASE, target)
    job.run(ShopReader(spark, data_dir).stream("dim_topic"), options)
    updates = changelogs.get_latest_updates(
        target.read(spark), WIDE_LINE_CHANGELOG, order=POSITION_COLUMNS
    )
    return changelogs.get_live_rows(updates, WIDE_LINE_CHANGELOG)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag per partition of the change and cart topics."""
    shop = ShopReader(spark, data_dir)
    changes = shop.table("dim_topic").withColumn("topic", lit(CHANGE_TOPIC))
    carts = shop.table("cart_topic").withColumn("topic", lit(CART_TOPIC))
    return offsets.compute_consumer_lag(
        shop.table("group_offsets"), changes.unionByName(carts)
    )


def consumer_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that rewound a consumer group's offset, which explain downstream duplicates."""
    return offsets.find_offset_rewinds(
        ShopReader(spark, data_dir).table("group_offsets")
    )


def replay_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the change topic offsets from which to replay all changes since ``REPLAY_SINCE``."""
    return offsets.find_replay_offsets(
        ShopReader(spark, data_dir).table("dim_topic"), REPLAY_SINCE
    )


def _decode_keys_and_values(messages: DataFrame) -> DataFrame:
    return messages.select(
        *ORIGIN_COLUMNS,
        col("msg_key").cast("string").alias("out_key"),
        col("msg_value").cast("string").alias("out_value"),
    )
