"""The shop's tables, each stored as ``<name>.parquet`` (file or directory) in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators.rules import ConfigTable, get_current_rules, rule_steps
from rowtide.runtime.scratch import create_scratch_folder
from rowtide.schemas import (
    CELL_SCHEMA,
    LOG_SCHEMA,
    MESSAGE_SCHEMA,
    OFFSET_SCHEMA,
    RULE_SCHEMA,
)
from rowtide.sources.topics import stream_files
from rowtide.streaming.runner import RunOptions

DATABASE = "shop_app"
CONFIG = ConfigTable(DATABASE)
STORE_SCHEMA = "DIM_STORE"
CHANGE_TOPIC = "DIM_TOPIC"
CART_TOPIC = "CART_TOPIC"

PRODUCT_SCHEMA = (
    "id bigint, title string, brand_id bigint, category_id bigint, price decimal(12,2), "
    "stock bigint, on_sale boolean, description string"
)

SCHEMAS = {
    "dim_topic": MESSAGE_SCHEMA,
    "cart_topic": MESSAGE_SCHEMA,
    "binlog_events": LOG_SCHEMA,
    "routing_rules": RULE_SCHEMA,
    "rule_changes": LOG_SCHEMA,
    "group_offsets": OFFSET_SCHEMA,
    "product_snapshot": f"{PRODUCT_SCHEMA}, read_at timestamp_ntz",
    "dim_cells": CELL_SCHEMA,
}


class ShopReader:
    """Reads the tables in a data directory with their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self._data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self._spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table's files as a streaming DataFrame."""
        return stream_files(self._spark, self.path(name), SCHEMAS[name])

    def topic_and_rules(self) -> tuple[DataFrame, DataFrame]:
        """Return the CDC topic and the initial routing rules."""
        return self.table("dim_topic"), self.first_rules()

    def first_rules(self) -> DataFrame:
        """Return the initial snapshot of the routing rules."""
        return self.table("routing_rules")

    def rule_steps(self) -> DataFrame:
        """Return the full change history of the routing rules."""
        return rule_steps(self.first_rules(), self.table("rule_changes"), CONFIG)

    def final_rules(self) -> DataFrame:
        """Return the routing rules with all logged changes applied, reloading on each call."""
        return get_current_rules(self.rule_steps())


def prepare_bounded_run(spark: SparkSession) -> tuple[str, RunOptions]:
    """Return an output directory and run options to drain a stream once from the beginning."""
    scratch_dir = create_scratch_folder(spark)
    return f"{scratch_dir}/output", RunOptions(f"{scratch_dir}/checkpoint", drain=True)
