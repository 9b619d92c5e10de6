"""Plans that route the CDC topic, expose each routing stage and audit dropped messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from rowtide.functions.json_text import EMPTY_SCHEMA, STRING_MAP
from rowtide.functions.payloads import sorted_entries
from rowtide.jobs import accounting
from rowtide.jobs.dimensions import export_envelopes
from rowtide.operators.envelopes import WRITE_TYPES, decode_envelopes
from rowtide.operators.outcomes import get_unmatched_messages
from rowtide.operators.routing import (
    select_enriched_changes,
    route_changes_as_of,
    route_changes,
)
from rowtide.operators.rules import build_rule_versions
from rowtide.plans.shop import CONFIG, ShopReader, prepare_bounded_run
from rowtide.runtime.scratch import create_scratch_folder
from rowtide.schemas import POSITION_COLUMNS
from rowtide.sources.dimension_tables import DimensionTables
from rowtide.streaming.configuration import RuleManager, with_table_creation
from rowtide.streaming.routing import DimensionRouter, run_live_routing

_HEADER = (*POSITION_COLUMNS, "source_db", "source_table", "change_type", "ts", "xid")


def dim_routing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dimension job: drop invalid messages and deletes, then prune and tag changes by rule."""
    shop = ShopReader(spark, data_dir)
    output_dir, options = prepare_bounded_run(spark)
    load_rules = with_table_creation(
        shop.final_rules, DimensionTables(spark, output_dir)
    )
    router = DimensionRouter(spark, output_dir, load_rules)
    router.run(shop.stream("dim_topic"), options)
    return select_enriched_changes(router.routed())


def dim_live_routing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dimension job with the topic and the rule changes as two concurrent streams."""
    shop = ShopReader(spark, data_dir)
    output_dir, options = prepare_bounded_run(spark)
    rule_manager = RuleManager(
        spark, output_dir, CONFIG, DimensionTables(spark, output_dir)
    )
    rule_manager.load_snapshot(shop.first_rules())
    router = DimensionRouter(spark, output_dir, rule_manager.current)
    run_live_routing(
        router,
        shop.stream("dim_topic"),
        rule_manager,
        shop.stream("rule_changes"),
        options,
    )
    return select_enriched_changes(router.routed())


def cdc_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the header of each envelope, skipping malformed messages without failing."""
    envelopes = decode_envelopes(
        ShopReader(spark, data_dir).table("dim_topic"), data=EMPTY_SCHEMA
    )
    return envelopes.where("NOT malformed").select(*_HEADER, "commit", "xoffset")


def cdc_filter_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter envelopes to the types the dimension job keeps: insert, update and bootstrap insert."""
    headers = cdc_parse(spark, data_dir)
    return headers.where(col("change_type").isin(*WRITE_TYPES)).select(*_HEADER)


def dim_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sink table and row key for each routed change."""
    routed = route_changes(*ShopReader(spark, data_dir).topic_and_rules())
    return routed.select(*_HEADER, "sink_table", "row_key")


def dim_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projected columns of each routed change, one row per column."""
    routed = route_changes(*ShopReader(spark, data_dir).topic_and_rules())
    return routed.select(
        *POSITION_COLUMNS, "sink_table", explode("data").alias("column_name", "value")
    )


def dim_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dimension job's output for a stored topic in one pass, without writing it."""
    return select_enriched_changes(
        route_changes(*ShopReader(spark, data_dir).topic_and_rules(), old=STRING_MAP)
    )


def dim_enriched_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each routed change as a pruned and tagged JSON envelope, preserving value types."""
    messages, rules = ShopReader(spark, data_dir).topic_and_rules()
    return export_envelopes(messages, rules, create_scratch_folder(spark))


def dim_route_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic, routing each change by the rule version in effect at its event time."""
    shop = ShopReader(spark, data_dir)
    routed = route_changes_as_of(
        shop.table("dim_topic"), build_rule_versions(shop.rule_steps())
    )
    data = sorted_entries("data").alias("data")
    return routed.select(
        *POSITION_COLUMNS, "source_table", "ts", "sink_table", "rule_event_no", data
    )


def dim_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the traffic dropped because no rule matches its source table."""
    messages, rules = ShopReader(spark, data_dir).topic_and_rules()
    return accounting.write_unmatched(messages, rules, create_scratch_folder(spark))


def unmatched_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay initially unmatched messages, routing those that match the final rules."""
    shop = ShopReader(spark, data_dir)
    unmatched = get_unmatched_messages(*shop.topic_and_rules())
    return accounting.replay_unmatched(
        unmatched, shop.final_rules(), create_scratch_folder(spark)
    )


def cdc_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages the dimension job cannot process, with their raw bytes and the reason."""
    messages, rules = ShopReader(spark, data_dir).topic_and_rules()
    quarantine = accounting.write_quarantine(
        messages, rules, create_scratch_folder(spark)
    )
    return quarantine.select(*POSITION_COLUMNS, "msg_time", "reason", "msg_value")


def cdc_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count routed and dropped messages per day, broken down by drop reason."""
    messages, rules = ShopReader(spark, data_dir).topic_and_rules()
    return accounting.audit_topic(messages, rules, create_scratch_folder(spark))


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover and route changes from wrapped or double-encoded messages."""
    messages, rules = ShopReader(spark, data_dir).topic_and_rules()
    return accounting.replay_quarantine(messages, rules, create_scratch_folder(spark))
