"""Plans for the routing rules: current state, history, validation and impact analysis."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators import rule_traffic, rules
from rowtide.operators.small_side import SmallSide
from rowtide.plans.shop import CONFIG, STORE_SCHEMA, ShopReader, prepare_bounded_run
from rowtide.runtime.scratch import create_scratch_folder
from rowtide.schemas import RULE_COLUMNS
from rowtide.sources.datasets import write_table
from rowtide.sources.dimension_tables import DimensionTables
from rowtide.sources.sql_store import ExternalTables
from rowtide.streaming.configuration import RuleManager


def dim_config_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream config table changes, create the sink tables and return their columns."""
    shop = ShopReader(spark, data_dir)
    output_dir, options = prepare_bounded_run(spark)
    rule_manager = RuleManager(
        spark, output_dir, CONFIG, DimensionTables(spark, output_dir)
    )
    rule_manager.load_snapshot(shop.first_rules())
    rule_manager.run(shop.stream("rule_changes"), options)
    return rule_manager.tables.columns()


def dim_external_config_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream config table changes and report the external store DDL for each rule."""
    shop = ShopReader(spark, data_dir)
    output_dir, options = prepare_bounded_run(spark)
    rule_manager = RuleManager(
        spark,
        output_dir,
        CONFIG,
        external=ExternalTables(spark, output_dir, STORE_SCHEMA),
    )
    rule_manager.load_snapshot(shop.first_rules())
    rule_manager.run(shop.stream("rule_changes"), options)
    return rule_manager.external.report()


def config_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rule per source table with defaults applied, and write the active ones."""
    latest_rules = SmallSide(
        rules.get_last_stored_rules(ShopReader(spark, data_dir).rule_steps())
    ).rows
    write_table(
        latest_rules.where("active").select(*RULE_COLUMNS).hint("rebalance"),
        create_scratch_folder(spark),
    )
    return latest_rules


def config_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rule version with its validity interval."""
    return rules.build_rule_versions(ShopReader(spark, data_dir).rule_steps()).drop(
        "event_no"
    )


def config_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rule errors that would break table creation or cause silent data loss."""
    return rule_traffic.validate_rules(*ShopReader(spark, data_dir).topic_and_rules())


def dim_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the external store's CREATE TABLE statement for each usable rule."""
    usable_rules = rules.get_usable_rules(ShopReader(spark, data_dir).first_rules())
    return usable_rules.select(
        "source_table", rules.build_create_statement(STORE_SCHEMA).alias("ddl")
    )


def rule_column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rule's configured columns with the columns observed in the topic."""
    return rule_traffic.compute_column_coverage(
        *ShopReader(spark, data_dir).topic_and_rules()
    )


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the final rules with the initial rules in a dry run over the whole topic."""
    shop = ShopReader(spark, data_dir)
    return rule_traffic.compute_rule_change_impact(
        *shop.topic_and_rules(), shop.final_rules()
    )


def dim_rule_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows to backfill because their rule was added or updated after their last change."""
    shop = ShopReader(spark, data_dir)
    versions = rules.build_rule_versions(shop.rule_steps())
    backfill_rows = rule_traffic.find_rows_to_backfill(
        shop.table("dim_topic"), versions
    )
    return write_table(backfill_rows, create_scratch_folder(spark), by=["sink_table"])
