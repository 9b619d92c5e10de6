"""Tests for streaming job state and rejected records. The malformed payloads are synthetic."""

from datetime import datetime

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from rowtide.operators.binlog import row_schema
from rowtide.operators.changelogs import Changelog
from rowtide.plans import dimensions, dimensions_sql
from rowtide.plans.shop import ShopReader
from rowtide.schemas import ARRIVAL_ORDER, OFFSET_SCHEMA, POSITION_COLUMNS
from rowtide.sources.addresses import stream_log
from rowtide.sources.cell_store import CellStore
from rowtide.sources.dimension_tables import DimensionTables
from rowtide.sources.topics import FolderTopic, deduplicate_records
from rowtide.streaming.archive import LogArchive
from rowtide.streaming.changelogs import PurchaseJoin, RetractionGenerator
from rowtide.streaming.feeds import FactEnricher
from rowtide.streaming.group_reader import GroupReader
from rowtide.streaming.monitors import WindowedChangeCountMonitor
from rowtide.streaming.sync import CellSync, LogSync, TableReplica, run_capture_and_sync
from tests.support.builders import (
    change,
    write_file_atomically,
    event,
    frame,
    log,
    messages,
    rules,
)
from tests.support.results import assert_matches_sql, collect_sorted_rows
from tests.support.streams import (
    to_batch_df,
    make_drain_options,
    process_batches,
    remove_last_commit,
    split_into_batches,
)

RULES = rules(("brand", "dim_brand", "id,name,origin"))


def test_pending_facts_persist_across_restarts_and_replays(spark, odd_shop, tmp_path):
    load_rules = ShopReader(spark, odd_shop).first_rules
    for batch in split_into_batches(
        pq.read_table(f"{odd_shop}/dim_topic.parquet"), ARRIVAL_ORDER, 3
    ):
        stream_df = FolderTopic(
            write_file_atomically(tmp_path / "topic", batch)
        ).stream(spark)
        job = FactEnricher(spark, str(tmp_path), load_rules, dimensions.LINE_PRODUCTS)
        job.run(stream_df, make_drain_options(tmp_path))
        remove_last_commit(tmp_path / "checkpoint")
    job.finish()
    columns = "fact.id AS line_id", "row_key AS product_id", "status", "version.*"
    lines_df = (
        job.output.read()
        .selectExpr("msg_partition", "msg_offset", *columns)
        .drop("price")
    )
    assert_matches_sql(lines_df, dimensions_sql.LINES_WITH_LIVE_PRODUCT, odd_shop)


def test_pending_fact_joins_to_late_arriving_product(spark, tmp_path):
    rules_df = spark.createDataFrame(rules(("product", "dim_product", "id,title")))
    job = FactEnricher(spark, str(tmp_path), lambda: rules_df, dimensions.LINE_PRODUCTS)
    lines = [change("purchase_line", id=i, product_id=i) for i in (1, 2)]
    process_batches(
        spark,
        job,
        messages(*lines),
        messages(change("product", id=1, title="t"), first_offset=9),
    )
    assert collect_sorted_rows(job.output.read(), "status", "version.title") == [
        ("waited", "t")
    ]
    job.finish()
    assert collect_sorted_rows(job.output.read(), "row_key", "status") == [
        ("1", "waited"),
        ("2", "missing"),
    ]


def test_cell_sync_keeps_latest_value_per_cell(spark, tmp_path):
    store = CellStore(spark, str(tmp_path))
    job = CellSync(store, lambda: spark.createDataFrame(RULES))
    late_change = change(ts=1, id=1, name="older", origin="kept")
    process_batches(
        spark,
        job,
        messages(change(ts=2, id=1, name=None)),
        messages(late_change, "{", change()),
    )
    assert collect_sorted_rows(store.table("dim_brand")) == [("1", None, "kept")]
    assert collect_sorted_rows(job.set_aside.read(), "reason") == [
        ("malformed",),
        ("no_key",),
    ]


def test_late_update_does_not_restore_deleted_row(spark, tmp_path):
    read_at = datetime(1970, 1, 1)
    snapshot_df = frame(
        spark, "id bigint, read_at timestamp_ntz", (1, read_at), (2, read_at)
    )
    replica = TableReplica(
        spark, str(tmp_path), "shop_app", "brand", row_schema(snapshot_df)
    )
    replica.load_snapshot(snapshot_df)
    delete_event = event("brand", "d", 9, before={"id": 1})
    late_update = event("brand", "u", 5, after={"id": 1})
    process_batches(
        spark, replica, log(delete_event), log(late_update, "{", first_number=2)
    )
    replica.load_snapshot(snapshot_df)
    assert collect_sorted_rows(replica.read()) == [(2, None)]
    assert collect_sorted_rows(replica.set_aside.read(), "event_no", "reason") == [
        (3, "malformed")
    ]


def test_log_sync_stores_rejects_per_layer_and_publishes_tables(spark, tmp_path):
    events = log(
        event("brand", "c", after={"id": 1, "x": 2}), event("brand", "c", after={}), "{"
    )
    source_df = stream_log(
        spark, FolderTopic(write_file_atomically(tmp_path / "log", events))
    )
    raw_topic = FolderTopic(str(tmp_path / "raw"))
    sync = LogSync(
        spark, str(tmp_path), "shop_app", lambda: spark.createDataFrame(RULES)
    )
    run_capture_and_sync(source_df, raw_topic, sync, make_drain_options(tmp_path))
    tables = DimensionTables(spark, str(tmp_path / "published"))
    sync.publish(tables)
    assert collect_sorted_rows(tables.read("dim_brand")) == [("1", None, None)]
    assert collect_sorted_rows(raw_topic.read(spark, "malformed"), "msg_value") == [
        (b"{",)
    ]
    assert collect_sorted_rows(sync.set_aside.read(), "event_no", "reason") == [
        (2, "no_key")
    ]


def test_retractions_match_emitted_rows_when_batches_overlap(spark, tmp_path):
    job = RetractionGenerator(
        spark, str(tmp_path), Changelog("id bigint, n bigint", ("id",))
    )
    values_by_offset = {9: '{"n":1}', 5: '{"n":2}', 7: None}
    process_batches(
        spark,
        job,
        *(
            messages(('{"id":1}', value), first_offset=offset)
            for offset, value in values_by_offset.items()
        ),
    )
    assert collect_sorted_rows(job.output.read(), "kind", "n") == [
        ("+I", 1),
        ("+U", 2),
        ("-D", 2),
        ("-U", 1),
    ]


def test_deleting_a_purchase_publishes_tombstones_for_its_lines(spark, tmp_path):
    target = FolderTopic(str(tmp_path / "topic"))
    lines = [
        change("purchase_line", id=line_id, purchase_id=1) for line_id in range(100)
    ]
    insert_batch = messages(change("purchase", id=1), *lines)
    delete_batch = messages(change("purchase", "delete", ts=2, id=1), first_offset=200)
    job = PurchaseJoin(spark, str(tmp_path), "shop_app", target)
    process_batches(spark, job, insert_batch, delete_batch)
    job.process(to_batch_df(spark, delete_batch), "run.1")
    published_df = deduplicate_records(target.read(spark))
    assert target.read(spark).count() == 300
    assert (
        published_df.count()
        == published_df.select(*POSITION_COLUMNS).distinct().count()
        == 200
    )
    line_7_df = published_df.where("""string(msg_key) = '{"line_id":"7"}'""").orderBy(
        *POSITION_COLUMNS
    )
    assert [row.msg_value is None for row in line_7_df.collect()] == [False, True]


def test_late_change_is_quarantined_and_not_counted(spark, tmp_path):
    monitor = WindowedChangeCountMonitor(spark, str(tmp_path))
    process_batches(spark, monitor, messages(change(ts=1)))
    assert monitor.counts.read().isEmpty()
    assert collect_sorted_rows(monitor.set_aside.read(), "reason") == [("too_late",)]


def test_archive_compacts_partitions_and_replays_selected_table(spark, tmp_path):
    first_batch = log(event("brand", "c"), event("shelf", "c"), "{")
    for batch in (first_batch, first_batch, log(event("brand", "d"), first_number=4)):
        topic = FolderTopic(
            write_file_atomically(tmp_path / "log", batch),
            options={"maxFilesPerTrigger": "1"},
        )
    archive = LogArchive(spark, str(tmp_path / "archive"))
    archive.run(stream_log(spark, topic), make_drain_options(tmp_path))
    brand_events_df = archive.events(
        archive.inventory().where("source_table = 'brand'")
    )
    assert collect_sorted_rows(brand_events_df, "event_no") == [(1,), (4,)]
    assert len(brand_events_df.inputFiles()) == 1
    assert collect_sorted_rows(archive.set_aside()) == [(3, "{")]


def test_consumer_group_does_not_reprocess_messages_in_new_run(spark, tmp_path):
    batch = messages('{"n":0}', '{"n":1}', "{", None)
    stream_df = FolderTopic(write_file_atomically(tmp_path / "topic", batch)).stream(
        spark
    )
    commits_df = frame(spark, OFFSET_SCHEMA, ("group", "T", 0, 1, datetime(2025, 3, 1)))
    reader = GroupReader(
        spark, str(tmp_path), "group", "T", StructType.fromDDL("n int"), commits_df
    )
    for run_name in ("first", "second"):
        reader.run(stream_df, make_drain_options(tmp_path / run_name))
    assert collect_sorted_rows(reader.rows.read(), "n") == [(1,)]
    assert collect_sorted_rows(reader.set_aside.read(), "msg_offset") == [(2,)]
    assert collect_sorted_rows(reader.positions(), "next_offset") == [(4,)]
