"""Batch jobs persist the records they reject. The corrupt payloads are synthetic."""

import json

import pytest

from rowtide.jobs import accounting, json_topics, raw_layer
from rowtide.operators.changelogs import Changelog
from rowtide.sources.set_aside import open_rejected_log_rows, open_rejected_messages
from rowtide.sources.topics import FolderTopic
from tests.support.builders import change, event, log, messages, rules
from tests.support.results import collect_sorted_rows

BRAND_RULE = ("brand", "dim_brand", "id")


def test_audit_fails_when_message_has_two_outcomes(spark, tmp_path):
    inputs = map(
        spark.createDataFrame, (messages(change(id=1)), rules(BRAND_RULE, BRAND_RULE))
    )
    with pytest.raises(accounting.AuditError, match="add up to 2"):
        accounting.audit_topic(*inputs, str(tmp_path))


def test_write_quarantine_is_idempotent(spark, tmp_path):
    inputs = [
        spark.createDataFrame(rows)
        for rows in (messages(b"\xff", change()), rules(BRAND_RULE))
    ]
    for _ in range(2):
        quarantined_df = accounting.write_quarantine(*inputs, str(tmp_path))
    expected = [("bad_utf8", b"\xff"), ("no_key", change().encode())]
    assert collect_sorted_rows(quarantined_df, "reason", "msg_value") == expected


def test_unrepairable_messages_remain_rejected_after_replay(spark, tmp_path):
    topic = messages(json.dumps(change(id=1)), "[1]", change(id=2))
    inputs = map(spark.createDataFrame, (topic, rules(BRAND_RULE)))
    assert collect_sorted_rows(
        accounting.replay_quarantine(*inputs, str(tmp_path)), "repair"
    ) == [("string",)]
    assert collect_sorted_rows(
        open_rejected_messages(spark, str(tmp_path)).read(), "msg_value"
    ) == [(b"[1]",)]


def test_messages_without_rule_remain_rejected_after_replay(spark, tmp_path):
    topic = messages(change(id=1), change("shelf", id=2))
    inputs = map(spark.createDataFrame, (topic, rules(BRAND_RULE)))
    assert collect_sorted_rows(
        accounting.replay_unmatched(*inputs, str(tmp_path)), "msg_offset"
    ) == [(0,)]
    rejected_df = open_rejected_messages(spark, str(tmp_path)).read()
    assert collect_sorted_rows(rejected_df, "msg_offset", "reason") == [
        (1, "unmatched")
    ]


def test_invalid_messages_do_not_upsert_or_delete_rows(spark, tmp_path):
    topic = messages(('{"id":1}', '{"n":5}'), ('{"id":"1"}', ""), ('{"id":1.5}', None))
    changelog = Changelog("id bigint, n bigint", ("id",))
    result_df = json_topics.materialize_changelog(
        spark.createDataFrame(topic), changelog, str(tmp_path)
    )
    assert collect_sorted_rows(result_df, "id", "n") == [(1, 5)]
    rejected_df = open_rejected_messages(spark, str(tmp_path)).read()
    assert collect_sorted_rows(rejected_df, "msg_offset", "reason") == [
        (1, "bad_value"),
        (2, "bad_key"),
    ]


def test_mirror_rejects_malformed_and_keyless_events(spark, tmp_path):
    inputs = map(
        spark.createDataFrame, (log("{}", event("brand", "c", after={"x": 1})), rules())
    )
    assert raw_layer.mirror_database(*inputs, "shop_app", str(tmp_path)).isEmpty()
    rejected_df = open_rejected_log_rows(spark, str(tmp_path)).read()
    assert collect_sorted_rows(rejected_df, "event_no", "reason") == [
        (1, "malformed"),
        (2, "no_key"),
    ]


def test_publish_log_changes_preserves_types_and_dead_letters_malformed_events(
    spark, tmp_path
):
    update = event(
        "brand", "u", 1999, {"id": 1, "n": 2.5, "on": True}, {"id": 1, "n": 3}
    )
    topic = FolderTopic(str(tmp_path))
    raw_layer.publish_log_changes(
        spark.createDataFrame(log(update, "cut {")), "shop_app", topic
    )
    assert json.loads(topic.read(spark).first().msg_value) == json.loads(
        change(kind="update", old={"n": 2.5, "on": True}, id=1, n=3)
    )
    assert collect_sorted_rows(topic.read(spark, "malformed"), "msg_value") == [
        (b"cut {",)
    ]
