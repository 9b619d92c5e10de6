"""CLI commands for batch jobs."""

from argparse import Namespace
from pkgutil import resolve_name

import rowtide
from rowtide.cli.options import (
    READ_OPTIONS,
    TOPIC_READ_OPTIONS,
    RULE_OPTIONS,
    Inputs,
    command,
)
from rowtide.jobs import (
    accounting,
    dimensions,
    erasure,
    json_topics,
    raw_layer,
    rekeying,
)
from rowtide.operators.binlog import SnapshotSource
from rowtide.operators.rules import build_sink_layouts
from rowtide.plans.catalog import PLANS
from rowtide.schemas import CELL_SCHEMA
from rowtide.sources.cell_store import CellStore, publish_tables
from rowtide.sources.datasets import write_table
from rowtide.sources.dimension_tables import DimensionTables
from rowtide.sources.sql_store import SqlStore
from rowtide.streaming.routing import DimensionRouter


@command("topic output", f"{RULE_OPTIONS} catalog-database {TOPIC_READ_OPTIONS}")
def rebuild(inputs: Inputs, args: Namespace) -> None:
    """Overwrite all dimension tables with the topic's latest routed row per key."""
    messages = inputs.messages()
    rules = inputs.rules()
    dimensions.rebuild_dimensions(messages, rules, args.output, args.catalog_database)


@command("topic store", f"{RULE_OPTIONS} cells {TOPIC_READ_OPTIONS}")
def merge(inputs: Inputs, args: Namespace) -> None:
    """Merge the topic into the dimension store, including deletes and key changes."""
    dimensions.merge_into_store(inputs.messages(), inputs.rules(), _store(inputs, args))


@command("dump table store", f"{RULE_OPTIONS} key cells kafka-config")
def refresh(inputs: Inputs, args: Namespace) -> None:
    """Fully refresh one table in the dimension store from a complete dump of its source."""
    dump_df = inputs.spark.read.parquet(args.dump)
    dimensions.refresh_table(
        dump_df, args.table, inputs.rules(), _store(inputs, args), args.key
    )


@command("store output", f"{RULE_OPTIONS} cells catalog-database kafka-config")
def publish_store(inputs: Inputs, args: Namespace) -> None:
    """Export the dimension store as plain tables with the columns listed in the current rules."""
    tables = DimensionTables(inputs.spark, args.output, args.catalog_database)
    publish_tables(
        _store(inputs, args).read(), build_sink_layouts(inputs.rules()), tables
    )


@command("topic output", f"{RULE_OPTIONS} {TOPIC_READ_OPTIONS}")
def history(inputs: Inputs, args: Namespace) -> None:
    """Write every version of each dimension row with its validity interval (SCD Type 2)."""
    dimensions.write_history(inputs.messages(), inputs.rules(), args.output)


@command("topic first-day last-day output", f"{RULE_OPTIONS} {TOPIC_READ_OPTIONS}")
def snapshots(inputs: Inputs, args: Namespace) -> None:
    """Write an end-of-day snapshot of every dimension for each day in a date range."""
    date_range = args.first_day, args.last_day
    dimensions.write_daily_snapshots(
        inputs.messages(), inputs.rules(), *date_range, args.output
    )


@command("topic output", f"{RULE_OPTIONS} {TOPIC_READ_OPTIONS}")
def export(inputs: Inputs, args: Namespace) -> None:
    """Write the routed changes as JSON envelopes, in one directory per sink table."""
    dimensions.export_envelopes(inputs.messages(), inputs.rules(), args.output)


@command("topic output", f"{RULE_OPTIONS} connect store-schema {TOPIC_READ_OPTIONS}")
def sync_external(inputs: Inputs, args: Namespace) -> None:
    """Write upserts for the latest dimension rows, and execute them if --connect is given."""
    store = SqlStore(resolve_name(args.connect)) if args.connect else None
    messages = inputs.messages()
    rules = inputs.rules()
    dimensions.sync_external(messages, rules, args.store_schema, args.output, store)


@command("topic output", f"{RULE_OPTIONS} {TOPIC_READ_OPTIONS}")
def audit(inputs: Inputs, args: Namespace) -> None:
    """Count the topic's messages by day and outcome, and fail if the counts do not reconcile."""
    accounting.audit_topic(inputs.messages(), inputs.rules(), args.output)


@command("topic output", f"{RULE_OPTIONS} {TOPIC_READ_OPTIONS}")
def quarantine(inputs: Inputs, args: Namespace) -> None:
    """Quarantine the messages that the dimension job cannot process, by rejection reason."""
    accounting.write_quarantine(inputs.messages(), inputs.rules(), args.output)


@command("topic output", f"{RULE_OPTIONS} {TOPIC_READ_OPTIONS}")
def recover(inputs: Inputs, args: Namespace) -> None:
    """Repair and route messages rejected only for being wrapped or double-encoded."""
    accounting.replay_quarantine(inputs.messages(), inputs.rules(), args.output)


@command("routed output", f"{RULE_OPTIONS} kafka-config")
def reroute(inputs: Inputs, args: Namespace) -> None:
    """Replay unmatched messages from the route command against the current rules."""
    unmatched_df = DimensionRouter(inputs.spark, args.routed, inputs.rules).set_aside()
    accounting.replay_unmatched(unmatched_df, inputs.rules(), args.output)


@command("source database output", f"{RULE_OPTIONS} {READ_OPTIONS}")
def mirror(inputs: Inputs, args: Namespace) -> None:
    """Rebuild the current state of every table in a database from its change log."""
    raw_layer.mirror_database(inputs.log(), inputs.rules(), args.database, args.output)


@command("source database target", READ_OPTIONS)
def bridge(inputs: Inputs, args: Namespace) -> None:
    """Publish a change log's row events as change envelopes for the dimension job."""
    raw_layer.publish_log_changes(
        inputs.log(), args.database, inputs.topic(args.target)
    )


@command("dump database table output", "key")
def publish_dump(inputs: Inputs, args: Namespace) -> None:
    """Write a table dump as snapshot-read envelopes to bootstrap change log consumers."""
    source = SnapshotSource(
        args.database, args.table, "rowtide", rowtide.__version__, args.key
    )
    raw_layer.publish_snapshot(
        inputs.spark.read.parquet(args.dump), source, args.output
    )


@command("rows target", "kafka-config")
def publish_table(inputs: Inputs, args: Namespace) -> None:
    """Publish every row of a table as a JSON message."""
    json_topics.publish_table(
        inputs.spark.read.parquet(args.rows), inputs.topic(args.target)
    )


@command("topic columns keys output", TOPIC_READ_OPTIONS)
def materialize(inputs: Inputs, args: Namespace) -> None:
    """Write a keyed changelog as a table of the latest value per key, excluding deleted keys."""
    json_topics.materialize_changelog(
        inputs.messages(), inputs.changelog(), args.output
    )


@command("topic output", TOPIC_READ_OPTIONS)
def compact(inputs: Inputs, args: Namespace) -> None:
    """Write a compacted copy of a keyed changelog with only the latest message per key."""
    json_topics.compact_changelog(inputs.messages(), args.output)


@command("topic target", f"{RULE_OPTIONS} partitions {TOPIC_READ_OPTIONS}")
def rekey(inputs: Inputs, args: Namespace) -> None:
    """Republish changes by row key so that each row's changes stay ordered in one partition."""
    target = inputs.topic(args.target)
    rekeying.republish_by_row_key(
        inputs.messages(), inputs.rules(), target, args.partitions
    )


@command("topic source carts cells database output", TOPIC_READ_OPTIONS)
def erase_members(inputs: Inputs, args: Namespace) -> None:
    """Write copies of the topics, change log and cells with deleted members' data erased."""
    carts = inputs.topic(args.carts).read(inputs.spark)
    cells = inputs.table(args.cells, CELL_SCHEMA)
    member_config = erasure.MemberTableConfig(args.database)
    erasure.erase_members(
        inputs.messages(), inputs.log(), carts, cells, member_config, args.output
    )


@command("plan data", "output")
def report(inputs: Inputs, args: Namespace) -> None:
    """Run a predefined plan over a directory of shop tables and write or preview the result."""
    result = PLANS[args.plan](inputs.spark, args.data)
    if args.output:
        write_table(result, args.output)
    else:
        result.show(truncate=60)


def _store(inputs: Inputs, args: Namespace) -> CellStore:
    store = CellStore(inputs.spark, args.store)
    if args.cells:
        store.seed(inputs.table(args.cells, CELL_SCHEMA))
    return store
