"""Tests for the dimension routing job with live rule updates. Malformed payloads are synthetic."""

import json
from dataclasses import replace

from rowtide.operators.rules import ConfigTable
from rowtide.sources.addresses import stream_log
from rowtide.sources.dimension_tables import DimensionTables
from rowtide.sources.topics import FolderTopic
from rowtide.streaming.configuration import RuleManager
from rowtide.streaming.routing import DimensionRouter
from rowtide.streaming.runner import start
from tests.support.builders import (
    change,
    write_file_atomically,
    log,
    messages,
    rule_event,
    rules,
)
from tests.support.results import collect_sorted_rows
from tests.support.streams import make_drain_options

BRANDS = ("brand", "dim_brand", "id")
SHELVES = ("shelf", "dim_shelf", "id")
CONFIG_TABLE = ConfigTable("shop_app")


def process_available(query):
    # Call twice: the first call may return based on a listing taken before the new file arrived.
    query.processAllAvailable()
    query.processAllAvailable()


def test_rule_changes_apply_to_running_router_and_survive_restart(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    topic_dir = tmp_path / "topic"
    rule_log_dir = tmp_path / "edits"
    changes = change("brand", id=1), change("shelf", id=1)
    rule_manager = RuleManager(
        spark, output_dir, CONFIG_TABLE, DimensionTables(spark, output_dir)
    )
    rule_manager.load_snapshot(spark.createDataFrame(rules(BRANDS)))
    router = DimensionRouter(spark, output_dir, rule_manager.current)
    run_options = replace(
        make_drain_options(tmp_path), drain=False, interval="0 seconds"
    )
    rule_stream = stream_log(
        spark, FolderTopic(write_file_atomically(rule_log_dir, log()))
    )
    stream = FolderTopic(write_file_atomically(topic_dir, messages(*changes))).stream(
        spark
    )
    rules_query = start(
        rule_manager.name, rule_manager.writer(rule_stream), run_options
    )
    routing_query = start(router.name, router.writer(stream), run_options)
    try:
        process_available(routing_query)
        write_file_atomically(
            rule_log_dir,
            log(rule_event("d", 1, BRANDS), "cut {", rule_event("c", 2, after=SHELVES)),
        )
        process_available(rules_query)
        assert rule_manager.tables.read("dim_shelf").columns == ["id"]
        write_file_atomically(topic_dir, messages(*changes, first_offset=2))
        process_available(routing_query)
    finally:
        rules_query.stop()
        routing_query.stop()

    routed_rows = collect_sorted_rows(router.routed(), "msg_offset", "sink_table")
    assert routed_rows == [(0, "dim_brand"), (3, "dim_shelf")]
    assert collect_sorted_rows(router.set_aside(), "msg_offset") == [(1,), (2,)]
    assert collect_sorted_rows(rule_manager.set_aside.read(), "envelope") == [
        ("cut {",)
    ]
    restarted_manager = RuleManager(
        spark, output_dir, CONFIG_TABLE, DimensionTables(spark, output_dir)
    )
    restarted_manager.load_snapshot(spark.createDataFrame(rules(BRANDS)))
    assert collect_sorted_rows(restarted_manager.current(), "source_table") == [
        ("shelf",)
    ]


def test_counts_all_messages_and_propagates_deletes_when_enabled(
    spark, tmp_path, caplog
):
    input_messages = messages(
        change(kind="delete", id=1), None, '{"table":"brand","type":"insert"}', "{}"
    )
    stream = FolderTopic(
        write_file_atomically(tmp_path / "topic", input_messages)
    ).stream(spark)
    rules_df = spark.createDataFrame(rules(BRANDS))
    router = DimensionRouter(
        spark, str(tmp_path), lambda: rules_df, propagate_deletes=True
    )
    with caplog.at_level("INFO", "rowtide"):
        router.run(stream, make_drain_options(tmp_path))
    assert collect_sorted_rows(router.routed(), "change_type") == [("delete",)]
    assert collect_sorted_rows(router.set_aside(), "msg_offset", "reason") == [
        (1, "malformed"),
        (2, "no_data"),
    ]
    expected_counts = dict(
        routed=1, malformed=1, unmatched=0, no_data=1, delete=0, other_type=1
    )
    assert str(expected_counts) in caplog.text


def test_publishes_routed_changes_with_original_message_keys(spark, tmp_path):
    input_messages = messages(("key", change(id=1, unlisted=2)), change("shelf", id=1))
    stream = FolderTopic(
        write_file_atomically(tmp_path / "topic", input_messages)
    ).stream(spark)
    rules_df = spark.createDataFrame(rules(BRANDS))
    target_topic = FolderTopic(str(tmp_path / "target"))
    router = DimensionRouter(
        spark, str(tmp_path), lambda: rules_df, target=target_topic
    )
    router.run(stream, make_drain_options(tmp_path))
    ((key, value),) = collect_sorted_rows(
        target_topic.read(spark), "msg_key", "msg_value"
    )
    assert key == b"key"
    assert json.loads(value) == json.loads(change(id=1)) | {"sinkTable": "dim_brand"}
