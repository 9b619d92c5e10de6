"""CLI commands for streaming jobs, which run until stopped or, with ``--drain``, caught up."""

from argparse import Namespace
from dataclasses import replace
from functools import partial
from pkgutil import resolve_name

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rowtide.cli.options import (
    TOPIC_STREAM_OPTIONS,
    READ_OPTIONS,
    RULE_OPTIONS,
    STREAM_OPTIONS,
    Inputs,
    command,
)
from rowtide.operators.binlog import row_schema
from rowtide.plans.dimensions import LINE_PRODUCTS
from rowtide.runtime.session import build_small_state_session
from rowtide.schemas import CELL_SCHEMA, OFFSET_SCHEMA
from rowtide.sources.addresses import stream_log
from rowtide.sources.cell_store import CellStore
from rowtide.sources.dimension_tables import DimensionTables
from rowtide.sources.sql_store import ExternalTables, SqlStore
from rowtide.sources.topics import KafkaTopic
from rowtide.streaming import changelogs, feeds, monitors, relays
from rowtide.streaming.archive import LogArchive
from rowtide.streaming.capture import LogCapture
from rowtide.streaming.configuration import RuleManager, with_table_creation
from rowtide.streaming.copies import EventReader, DeduplicatingJob
from rowtide.streaming.group_reader import GroupReader
from rowtide.streaming.routing import DimensionRouter, run_live_routing
from rowtide.streaming.runner import run
from rowtide.streaming.sync import (
    CellSync,
    LogSync,
    TableReplica,
    TableServer,
    run_capture_and_sync,
)


@command("source database topic checkpoint", f"start console {STREAM_OPTIONS}")
def capture(inputs: Inputs, args: Namespace) -> None:
    """Publish a database's live log events, unchanged, to the raw topic."""
    job = LogCapture(args.database, inputs.topic(args.topic), args.console)
    job.run(_open_log_stream(inputs, args, job), inputs.run_options())


@command("topic output checkpoint", STREAM_OPTIONS)
def read_events(inputs: Inputs, args: Namespace) -> None:
    """Deduplicate events from the raw topic and append them to a table."""
    reader = EventReader(inputs.spark, args.output)
    job = DeduplicatingJob(inputs.spark, f"{args.output}/origins", reader)
    job.run(inputs.message_stream(), inputs.run_options())


@command("source output checkpoint", STREAM_OPTIONS)
def archive(inputs: Inputs, args: Namespace) -> None:
    """Archive a change log as JSON Lines, partitioned by database, table and day."""
    LogArchive(inputs.spark, args.output).run(inputs.log_stream(), inputs.run_options())


@command("source dump database table output checkpoint", f"key {STREAM_OPTIONS}")
def replicate(inputs: Inputs, args: Namespace) -> None:
    """Maintain a typed replica of one table, bootstrapped from its dump."""
    dump_df = inputs.spark.read.parquet(args.dump)
    replica = TableReplica(
        inputs.spark,
        args.output,
        args.database,
        args.table,
        row_schema(dump_df),
        args.key,
    )
    replica.load_snapshot(dump_df)
    replica.run(inputs.log_stream(), inputs.run_options())


@command(
    "rule-changes config-table output checkpoint",
    f"rules catalog-database external connect store-schema {STREAM_OPTIONS}",
)
def follow_rules(inputs: Inputs, args: Namespace) -> None:
    """Stream rule changes and create each sink table when a rule first references it."""
    external = None
    if args.external or args.connect:
        store = SqlStore(resolve_name(args.connect)) if args.connect else None
        external = ExternalTables(inputs.spark, args.output, args.store_schema, store)
    _create_rule_manager(inputs, args, external).run(
        inputs.rule_log_stream(), inputs.run_options()
    )


@command(
    "topic output checkpoint",
    f"{RULE_OPTIONS} target propagate-deletes gather catalog-database {TOPIC_STREAM_OPTIONS}",
)
def route(inputs: Inputs, args: Namespace) -> None:
    """Prune and tag each change according to its table's rule, and write it by sink table."""
    create_router = partial(
        DimensionRouter,
        inputs.spark,
        args.output,
        propagate_deletes=args.propagate_deletes,
        target=inputs.topic(args.target) if args.target else None,
        gather=args.gather,
    )
    if args.rule_changes:
        rule_manager = _create_rule_manager(inputs, args)
        rule_log = inputs.rule_log_stream()
        job = inputs.following(create_router(rule_manager.current))
        run_live_routing(
            job, inputs.message_stream(), rule_manager, rule_log, inputs.run_options()
        )
    else:
        inputs.follow(
            create_router(
                with_table_creation(inputs.rules, _open_sink_tables(inputs, args))
            )
        )


@command(
    "topic store checkpoint",
    f"{RULE_OPTIONS} cells catalog-database {TOPIC_STREAM_OPTIONS}",
)
def sync(inputs: Inputs, args: Namespace) -> None:
    """Upsert the topic's changes into the dimension store using the current routing rules."""
    store = CellStore(inputs.spark, args.store, args.catalog_database)
    store.seed(inputs.table(args.cells, CELL_SCHEMA))
    inputs.follow(CellSync(store, inputs.rules))


@command(
    "topic store catalog-database checkpoint", f"{RULE_OPTIONS} {TOPIC_STREAM_OPTIONS}"
)
def serve(inputs: Inputs, args: Namespace) -> None:
    """Keep all dimension tables current and queryable, routing by the rules as of arrival time."""
    store = CellStore(inputs.spark, args.store, args.catalog_database)
    inputs.follow(TableServer(store, inputs.rule_steps))


@command(
    "source database topic output checkpoint",
    f"{RULE_OPTIONS} start catalog-database tables {STREAM_OPTIONS}",
)
def sync_log(inputs: Inputs, args: Namespace) -> None:
    """Capture a change log into the raw topic and sync dimension rows from that topic."""
    raw_topic = inputs.topic(args.topic)
    job = LogSync(
        inputs.spark, args.output, args.database, inputs.rules, args.catalog_database
    )
    log_stream = _open_log_stream(inputs, args, LogCapture(args.database, raw_topic))
    run_capture_and_sync(log_stream, raw_topic, job, inputs.run_options())
    if args.tables:
        job.publish(DimensionTables(inputs.spark, args.tables))


@command("topic target checkpoint", STREAM_OPTIONS)
def relay(inputs: Inputs, args: Namespace) -> None:
    """Forward every text message from one topic to another."""
    relays.run_relay(
        inputs.message_stream(), inputs.topic(args.target), inputs.run_options()
    )


@command("topic output checkpoint", f"query {STREAM_OPTIONS}")
def sql(inputs: Inputs, args: Namespace) -> None:
    """Run streaming SQL on the change topic (view topic_db) and append the results to Parquet."""
    messages = inputs.message_stream()
    options = inputs.run_options()
    if args.query:
        relays.run_changelog_query(messages, args.query, args.output, options)
    else:
        relays.ChangelogTable(inputs.spark, args.output).run(messages, options)


@command(
    "topic group columns output checkpoint",
    f"commits interval drain restarts restart-seconds {READ_OPTIONS}",
)
def read_table(inputs: Inputs, args: Namespace) -> None:
    """Read a JSON topic as a typed table, starting from a consumer group's committed offsets."""
    topic = inputs.main_input(args.topic)
    schema = StructType.fromDDL(args.columns)
    if isinstance(topic, KafkaTopic):
        topic = replace(topic, by_origin=False)
    commits = inputs.table(args.commits, OFFSET_SCHEMA)
    reader = GroupReader(
        inputs.spark, args.output, args.group, topic.name, schema, commits
    )
    reader.run(topic.stream(inputs.spark), inputs.run_options())


@command("topic database table columns keys target checkpoint", STREAM_OPTIONS)
def publish_upserts(inputs: Inputs, args: Namespace) -> None:
    """Publish one table's changes as a keyed JSON changelog, with null tombstones for deletes."""
    relays.run_upsert_publish(
        inputs.message_stream(),
        args.database,
        args.table,
        inputs.changelog(),
        inputs.topic(args.target),
        inputs.run_options(),
    )


@command("topic columns keys output checkpoint", TOPIC_STREAM_OPTIONS)
def retractions(inputs: Inputs, args: Namespace) -> None:
    """Expand a keyed changelog into inserts, before and after images, and deletes."""
    job = changelogs.RetractionGenerator(inputs.spark, args.output, inputs.changelog())
    inputs.follow(job)


@command("topic output checkpoint", STREAM_OPTIONS)
def dedup(inputs: Inputs, args: Namespace) -> None:
    """Deduplicate change topic messages resent by an at-least-once producer."""
    job = feeds.Deduplicator(inputs.spark, args.output)
    job.run(inputs.message_stream(), inputs.run_options())


@command("topic output checkpoint", f"{RULE_OPTIONS} {TOPIC_STREAM_OPTIONS}")
def change_feed(inputs: Inputs, args: Namespace) -> None:
    """Emit only the changes that modify a dimension row, dropping no-ops."""
    job = feeds.ChangeFeed(inputs.spark, args.output, inputs.rules)
    inputs.follow(job)


@command("topic database output checkpoint", TOPIC_STREAM_OPTIONS)
def monitor(inputs: Inputs, args: Namespace) -> None:
    """Maintain monitoring tables for the topic's traffic, transactions and table inactivity."""
    spark = inputs.spark
    topic = inputs.main_input(args.topic)
    traffic_monitor = monitors.WindowedChangeCountMonitor(
        spark, f"{args.output}/traffic"
    )
    transaction_monitor = monitors.TransactionMonitor(
        spark, f"{args.output}/transactions"
    )
    inactivity_monitor = monitors.InactivityMonitor(spark, args.output, args.database)
    writers = {
        traffic_monitor.name: inputs.following(traffic_monitor).writer(
            topic.stream(spark)
        ),
        transaction_monitor.name: transaction_monitor.writer(topic.stream(spark)),
        inactivity_monitor.name: inactivity_monitor.writer(
            topic.stream(build_small_state_session(spark))
        ),
    }
    run(writers, inputs.run_options())


@command("topic output checkpoint", f"{RULE_OPTIONS} {TOPIC_STREAM_OPTIONS}")
def enrich_lines(inputs: Inputs, args: Namespace) -> None:
    """Enrich purchase lines with the current product, waiting up to an hour for late products."""
    job = feeds.FactEnricher(inputs.spark, args.output, inputs.rules, LINE_PRODUCTS)
    inputs.follow(job)


@command("topic database target output checkpoint", TOPIC_STREAM_OPTIONS)
def join_purchases(inputs: Inputs, args: Namespace) -> None:
    """Join purchase lines with their purchase and payments, and publish a keyed changelog."""
    target = inputs.topic(args.target)
    job = changelogs.PurchaseJoin(inputs.spark, args.output, args.database, target)
    inputs.follow(job)


@command("topic output checkpoint", TOPIC_STREAM_OPTIONS)
def cart_totals(inputs: Inputs, args: Namespace) -> None:
    """Maintain per-product totals from the keyed topic of cart lines."""
    job = changelogs.CartTotals(inputs.spark, args.output)
    inputs.follow(job)


def _open_sink_tables(inputs: Inputs, args: Namespace) -> DimensionTables:
    return DimensionTables(inputs.spark, args.output, args.catalog_database)


def _open_log_stream(inputs: Inputs, args: Namespace, job: LogCapture) -> DataFrame:
    """Open the change log stream, setting the starting position for a new checkpoint."""
    source = inputs.main_input(args.source)
    if isinstance(source, KafkaTopic):
        return stream_log(inputs.spark, replace(source, start=args.start or "latest"))
    log_stream = stream_log(inputs.spark, source)
    if args.start == "latest":
        job.skip_history(log_stream, inputs.run_options())
    return log_stream


def _create_rule_manager(
    inputs: Inputs, args: Namespace, external: ExternalTables | None = None
) -> RuleManager:
    tables = _open_sink_tables(inputs, args)
    rule_manager = RuleManager(
        inputs.spark, args.output, args.config_table, tables, external
    )
    rule_manager.load_snapshot(inputs.rule_snapshot())
    return rule_manager
