"""Plans that build, update and query the dimension tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowtide.functions.json_text import STRING_MAP
from rowtide.functions.payloads import sorted_entries
from rowtide.functions.values import parse_long, strict_cast
from rowtide.jobs import dimensions as jobs
from rowtide.operators import cells, dimensions
from rowtide.operators.envelopes import CHANGE_TYPES
from rowtide.operators.facts import FactLookup, extract_facts_and_versions, lookup_as_of
from rowtide.operators.routing import route_changes
from rowtide.operators.rules import build_sink_layouts
from rowtide.operators.wide_tables import MONEY_TYPE, build_wide_products
from rowtide.plans.shop import DATABASE, STORE_SCHEMA, ShopReader, prepare_bounded_run
from rowtide.runtime.scratch import create_scratch_folder
from rowtide.schemas import POSITION_COLUMNS
from rowtide.sources.cell_store import CellStore, publish_tables
from rowtide.sources.datasets import write_table
from rowtide.sources.dimension_tables import DimensionTables
from rowtide.streaming.feeds import ChangeFeed, FactEnricher
from rowtide.streaming.sync import CellSync

SNAPSHOT_DAYS = date(2025, 3, 3), date(2025, 3, 16)
INCREMENT = datetime(2025, 3, 10), datetime(2025, 3, 14)

LINE_PRODUCTS = FactLookup(
    database=DATABASE,
    fact_table="purchase_line",
    foreign_key="product_id",
    sink_table="dim_product",
    fact_members=("id", "quantity"),
    dimension_members=("title", "brand_id", "price"),
)


def dim_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the routed changes into the existing cell store and return its contents."""
    shop = ShopReader(spark, data_dir)
    output_dir, options = prepare_bounded_run(spark)
    store = CellStore(spark, output_dir)
    store.seed(shop.table("dim_cells"))
    CellSync(store, shop.final_rules).run(shop.stream("dim_topic"), options)
    return store.read()


def dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all dimension tables from the topic, keeping the latest routed row per key."""
    messages, rules = ShopReader(spark, data_dir).topic_and_rules()
    rows = jobs.rebuild_dimensions(messages, rules, create_scratch_folder(spark))
    return rows.withColumn("data", sorted_entries("data"))


def dim_merge_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic into the existing cells, including deletes and key changes."""
    shop = ShopReader(spark, data_dir)
    store = CellStore(spark, create_scratch_folder(spark))
    return jobs.merge_into_store(
        *shop.topic_and_rules(), store, previous=shop.table("dim_cells")
    )


def dim_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored product dimension from the snapshot and return the action for each row."""
    shop = ShopReader(spark, data_dir)
    store = CellStore(spark, create_scratch_folder(spark))
    store.seed(shop.table("dim_cells"))
    snapshot = shop.table("product_snapshot")
    rules = shop.first_rules()
    actions = jobs.refresh_table(snapshot, "product", rules, store)
    return actions.select("row_key", "action", sorted_entries("data").alias("data"))


def dim_store_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the stored tables to exactly the columns listed in the final rules."""
    shop = ShopReader(spark, data_dir)
    tables = DimensionTables(spark, create_scratch_folder(spark))
    rows = publish_tables(
        shop.table("dim_cells"), build_sink_layouts(shop.final_rules()), tables
    )
    return rows.withColumn("data", sorted_entries("data"))


def dim_store_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the stored cells and the topic, as a dry run of ``dim_sync_job``."""
    shop = ShopReader(spark, data_dir)
    routed = route_changes(shop.table("dim_topic"), shop.final_rules())
    return cells.measure_store_drift(shop.table("dim_cells"), routed)


def dim_external_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the upserts that sync an external SQL store with the latest dimension rows."""
    messages, rules = ShopReader(spark, data_dir).topic_and_rules()
    return jobs.sync_external(
        messages, rules, STORE_SCHEMA, create_scratch_folder(spark)
    )


def dim_stale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows left stale because the dimension job ignores deletes and key changes."""
    messages, rules = ShopReader(spark, data_dir).topic_and_rules()
    routed = route_changes(messages, rules, types=CHANGE_TYPES, old=STRING_MAP)
    return dimensions.find_stale_rows(routed)


def dim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write SCD Type 2 history: every version of each dimension row with its validity interval."""
    messages, rules = ShopReader(spark, data_dir).topic_and_rules()
    return jobs.write_history(messages, rules, create_scratch_folder(spark))


def dim_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a full end-of-day snapshot of every dimension for each day in ``SNAPSHOT_DAYS``."""
    messages, rules = ShopReader(spark, data_dir).topic_and_rules()
    return jobs.write_daily_snapshots(
        messages, rules, *SNAPSHOT_DAYS, create_scratch_folder(spark)
    )


def dim_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net dimension changes between the two ``INCREMENT`` timestamps."""
    messages, rules = ShopReader(spark, data_dir).topic_and_rules()
    routed = route_changes(messages, rules, types=CHANGE_TYPES)
    return dimensions.compute_net_changes(routed, *INCREMENT)


def dim_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension keys written by more than one source database or table."""
    messages, rules = ShopReader(spark, data_dir).topic_and_rules()
    return dimensions.find_key_collisions(route_changes(messages, rules))


def dim_product_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write products with their brand and category as one typed table."""
    messages, rules = ShopReader(spark, data_dir).topic_and_rules()
    return write_table(
        build_wide_products(messages, rules), create_scratch_folder(spark)
    )


def fact_lookup_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase line to its product version as of the purchase time."""
    messages, rules = ShopReader(spark, data_dir).topic_and_rules()
    facts_and_versions = extract_facts_and_versions(messages, rules, LINE_PRODUCTS)
    return lookup_as_of(facts_and_versions).select(
        col("fact.id").alias("line_id"),
        col("row_key").alias("product_id"),
        "ts",
        parse_long("fact.quantity").alias("quantity"),
        col("version_ts").alias("product_ts"),
        "version.title",
        "version.brand_id",
        strict_cast("version.price", MONEY_TYPE).alias("price"),
    )


def stream_fact_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each purchase line with its current product, waiting up to an hour for late products."""
    shop = ShopReader(spark, data_dir)
    output_dir, options = prepare_bounded_run(spark)
    job = FactEnricher(spark, output_dir, shop.first_rules, LINE_PRODUCTS)
    job.run(shop.stream("dim_topic"), options)
    job.finish()
    return job.output.read().select(
        *POSITION_COLUMNS,
        col("fact.id").alias("line_id"),
        col("row_key").alias("product_id"),
        "status",
        "version.title",
        "version.brand_id",
    )


def stream_dim_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit only the changes that modify a dimension row, for example to refresh caches."""
    shop = ShopReader(spark, data_dir)
    output_dir, options = prepare_bounded_run(spark)
    job = ChangeFeed(spark, output_dir, shop.first_rules)
    job.run(shop.stream("dim_topic"), options)
    return job.output.read()
