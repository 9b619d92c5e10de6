"""Tests that sink tables are created before their rules apply and reflect each micro-batch."""

from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta

import pytest

from rowtide.functions.times import epoch_of
from rowtide.operators.rules import ConfigTable, rule_steps
from rowtide.sources import keyed_tables
from rowtide.sources.addresses import stream_log
from rowtide.sources.cell_store import CellStore
from rowtide.sources.sql_store import ExternalTables, SqlStore
from rowtide.sources.topics import FolderTopic
from rowtide.streaming.configuration import RuleManager
from rowtide.streaming.runner import start
from rowtide.streaming.sync import CellSync, LogSync, TableServer
from tests.support.builders import (
    NOON,
    change,
    write_file_atomically,
    event,
    log,
    messages,
    rule_event,
    rules,
)
from tests.support.results import collect_sorted_rows
from tests.support.streams import make_drain_options, process_batches

CONFIG_TABLE = ConfigTable("shop_app")
BRAND_RULE = ("brand", "dim_brand", "id,name,origin")


@contextmanager
def running(job, open_stream, tmp_path):
    """Run a streaming job and yield a function that sends rows and waits for their processing."""
    input_dir = tmp_path / "input"
    input_dir.mkdir()
    run_options = replace(
        make_drain_options(tmp_path), drain=False, interval="0 seconds"
    )
    query = start(
        job.name, job.writer(open_stream(FolderTopic(str(input_dir)))), run_options
    )

    def send(rows):
        write_file_atomically(input_dir, rows)
        # Call twice: the first call may return based on a file listing from before the write.
        query.processAllAvailable()
        query.processAllAvailable()

    try:
        yield send
    finally:
        query.stop()


def test_synced_table_reflects_each_batch_without_rewriting_files(spark, tmp_path):
    store = CellStore(spark, str(tmp_path / "a store"), "synced")
    job = CellSync(store, lambda: spark.createDataFrame(rules(BRAND_RULE)))
    with running(job, lambda topic: topic.stream(spark), tmp_path) as send:
        send(messages(change(id=1, name="first", origin="kept"), change(id=2)))
        assert collect_sorted_rows(spark.table("synced.dim_brand")) == [
            ("1", "first", "kept"),
            ("2", None, None),
        ]
        initial_files = set(store.cells.dataset.read().inputFiles())
        send(messages(change(ts=2, id=1, name=None), first_offset=2))
        assert collect_sorted_rows(
            spark.sql("SELECT * FROM synced.dim_brand WHERE id = '1'")
        ) == [("1", None, "kept")]
    assert spark.table("synced.dim_brand").dtypes == [
        (column, "string") for column in ("id", "name", "origin")
    ]
    assert initial_files < set(store.cells.dataset.read().inputFiles())


def test_log_synced_table_stays_current_after_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_tables, "COMPACT_AFTER", 1)
    rules_df = spark.createDataFrame(rules(BRAND_RULE))
    job = LogSync(
        spark, str(tmp_path), "shop_app", lambda: rules_df, served_in="logged"
    )
    with running(job, lambda topic: stream_log(spark, topic), tmp_path) as send:
        for event_no in range(4):
            send(
                log(
                    event("brand", "u", after={"id": 1, "name": event_no}),
                    first_number=event_no,
                )
            )
            assert collect_sorted_rows(spark.table("logged.dim_brand")) == [
                ("1", str(event_no), None)
            ]


def test_table_server_applies_rules_as_of_arrival_time_with_fixed_schema(
    spark, tmp_path
):
    def make_rule_update(seconds, rule):
        return rule_event(
            "u", epoch_of(NOON + timedelta(seconds=seconds)) * 1000, BRAND_RULE, rule
        )

    rule_changes = log(
        make_rule_update(1, ("brand", "dim_brand", "id,origin,extra")),
        make_rule_update(2, (*BRAND_RULE, "name")),
    )
    steps_df = rule_steps(
        *map(spark.createDataFrame, (rules(BRAND_RULE), rule_changes)), CONFIG_TABLE
    )
    changes = [
        change(ts=n, id=1, name=f"n{n}", origin=f"o{n}", extra=n) for n in range(3)
    ]
    for _ in range(2):
        server = TableServer(
            CellStore(spark, str(tmp_path), "served"), lambda: steps_df
        )
        process_batches(spark, server, messages(*changes, "{", change("shelf", id=1)))
        assert collect_sorted_rows(spark.table("served.dim_brand")) == [
            ("1", "n0", "o1")
        ]
        rejected_rows = collect_sorted_rows(
            server.set_aside.read(), "msg_offset", "reason"
        )
        assert rejected_rows == [(2, "other_key"), (3, "malformed")]


class SpyConnection:
    """Fake DB-API connection that records each statement and the rules published at that time."""

    def __init__(self):
        self.keeper = None
        self.seen = []
        self.is_down = False

    def cursor(self):
        return self

    def execute(self, statement):
        if self.is_down:
            raise OSError("the store is away")
        self.seen.append(
            (statement, collect_sorted_rows(self.keeper.current(), "source_table"))
        )

    def commit(self):
        """No-op: statements take effect immediately."""

    def close(self):
        """No-op: there are no resources to release."""


def test_external_table_is_created_before_its_rule_is_published(spark, tmp_path):
    connection = SpyConnection()
    external = ExternalTables(spark, str(tmp_path), "S", SqlStore(lambda: connection))
    manager = connection.keeper = RuleManager(
        spark, str(tmp_path), CONFIG_TABLE, external=external
    )
    manager.load_snapshot(spark.createDataFrame(rules(("a", "s", "id"))))
    new_rules = (
        ("b", "t", "id, x", "", "SALT_BUCKETS = 2"),
        ("c", "s", "id"),
        ("d", "un safe", "id"),
    )
    rule_changes = log(*(rule_event("c", 1, after=rule) for rule in new_rules))
    connection.is_down = True
    with pytest.raises(OSError, match="away"):
        process_batches(spark, manager, rule_changes)
    assert collect_sorted_rows(manager.current(), "source_table") == [("a",)]
    connection.is_down = False
    process_batches(spark, manager, rule_changes)
    ddl_prefix = "create table if not exists S."
    assert connection.seen == [
        (f"{ddl_prefix}s(id varchar primary key)", []),
        (
            f"{ddl_prefix}t(id varchar primary key, x varchar) SALT_BUCKETS = 2",
            [("a",)],
        ),
        (f"{ddl_prefix}s(id varchar primary key)", [("a",)]),
    ]
    process_batches(spark, manager, rule_changes)
    assert collect_sorted_rows(manager.current(), "source_table") == [
        ("a",),
        ("b",),
        ("c",),
    ]
    outcomes = [("a", "first"), ("b", "first"), ("c", "later"), ("d", "refused")]
    assert collect_sorted_rows(external.report(), "source_table", "outcome") == outcomes
