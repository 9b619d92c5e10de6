"""Tests for batch jobs that publish or clean topics. The corrupt payloads are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, input_file_name

from rowtide.jobs import accounting, erasure, json_topics, raw_layer, rekeying
from rowtide.plans import topics, topics_sql
from rowtide.schemas import CELL_SCHEMA, POSITION_COLUMNS
from rowtide.sources.datasets import Dataset, write_table
from rowtide.sources.topics import OUTPUT_POSITION_COLUMNS, FolderTopic
from rowtide.streaming.feeds import ChangeFeed
from tests.support.builders import change, event, frame, log, messages, rules
from tests.support.results import assert_matches_sql, collect_sorted_rows
from tests.support.streams import to_batch_df


def test_quarantine_rerun_appends_only_new_messages(spark, tmp_path):
    rules_df = spark.createDataFrame(rules(("brand", "dim_brand", "id")))
    for payloads in (["{", None], ["{", None], ["{", None, "{"]):
        quarantined_df = accounting.write_quarantine(
            to_batch_df(spark, messages(*payloads)), rules_df, str(tmp_path)
        )
        assert (
            quarantined_df.count()
            == spark.read.parquet(str(tmp_path)).count()
            == len(payloads)
        )


def test_publish_log_changes_uses_same_key_for_same_row(spark, tmp_path):
    events = log(
        event("brand", "c", after={"id": 7}),
        event("brand", "d", before={"id": "7"}),
        "{",
    )
    target = FolderTopic(str(tmp_path))
    raw_layer.publish_log_changes(spark.createDataFrame(events), "shop_app", target)
    expected_key = b'{"database":"shop_app","table":"brand","pk.id":"7"}'
    assert collect_sorted_rows(target.read(spark), "msg_key") == [
        (expected_key,),
        (expected_key,),
    ]


def test_second_publish_appends_to_existing_partitions(spark, tmp_path):
    target = FolderTopic(str(tmp_path))
    for start_id in (0, 4):
        json_topics.publish_table(
            spark.range(start_id, start_id + 4, numPartitions=2), target
        )
    published_df = target.read(spark).orderBy(*POSITION_COLUMNS)
    assert [row.msg_partition for row in published_df.collect()] == [0] * 4 + [1] * 4
    assert [int(row.msg_value[6:-1]) for row in published_df.collect()] == [
        0,
        1,
        4,
        5,
        2,
        3,
        6,
        7,
    ]
    assert published_df.select(*POSITION_COLUMNS).distinct().count() == 8


@pytest.mark.parametrize("shop", ["odd_shop", "busy_shop"])
def test_rekeyed_changes_are_partitioned_by_key_and_ordered(
    request, spark, slice_into, shop
):
    slice_into(200)
    data_dir = request.getfixturevalue(shop)
    rekeyed_df = topics.topic_rekey_job(spark, data_dir)
    assert_matches_sql(
        rekeyed_df.drop(*OUTPUT_POSITION_COLUMNS), topics_sql.REKEYED_CHANGES, data_dir
    )
    assert (
        rekeyed_df.select(*OUTPUT_POSITION_COLUMNS)
        .where("out_offset >= 0")
        .distinct()
        .count()
        == rekeyed_df.count()
    )
    keys_df = rekeyed_df.select("out_key", "out_partition").distinct()
    keys_per_partition = dict(
        collect_sorted_rows(keys_df.groupBy("out_partition").count())
    )
    assert (
        sum(keys_per_partition.values())
        == rekeyed_df.select("out_key").distinct().count()
    )
    assert set(keys_per_partition) <= set(range(12))
    assert (
        keys_df.count() < 1000
        or 6 * max(keys_per_partition.values()) <= keys_df.count()
    )


def test_rekeying_rerun_appends_only_new_messages(spark, tmp_path):
    rules_df = spark.createDataFrame(rules(("coupon", None, None, "code")))
    target = FolderTopic(str(tmp_path))
    payloads = [
        change("coupon", ts=2, code="a"),
        change("coupon", ts=1, code="a"),
        change(),
        "{",
    ]
    for batch in (payloads, payloads, [*payloads, change("coupon", ts=3, code="a")]):
        rekeying.republish_by_row_key(
            to_batch_df(spark, messages(*batch)), rules_df, target
        )
    assert [
        row.msg_offset
        for row in target.read_placed(spark).sort(*OUTPUT_POSITION_COLUMNS).collect()
    ] == [1, 0, 4]
    unkeyed_df = target.read(spark, rekeying.UNKEYED).select(
        col("msg_value").cast("string")
    )
    assert {value for (value,) in collect_sorted_rows(unkeyed_df)} == set(
        payloads[2:]
    ) and unkeyed_df.count() == 2


@pytest.fixture
def bulky_topic(spark):
    """Yield 2000 changes in one partition, far above the size limit. Every other id is null."""
    rng = random.Random(1)
    payloads = [
        change(ts=-n, id=7 if n % 2 else None, name=rng.randbytes(250).hex())
        for n in range(2000)
    ]
    size_settings = ("spark.sql.files.maxPartitionBytes", "parquet.block.size")
    for setting in size_settings:
        spark.conf.set(setting, 2**16)
    yield to_batch_df(spark, messages(*payloads)).coalesce(1)
    for setting in size_settings:
        spark.conf.unset(setting)


def count_rows_per_file(df):
    return [
        count for _, count in collect_sorted_rows(df.groupBy(input_file_name()).count())
    ]


def test_rekeying_splits_large_topic_across_tasks(spark, tmp_path, bulky_topic):
    rules_df = spark.createDataFrame(rules(("brand", "dim_brand", "id")))
    target = FolderTopic(str(tmp_path))
    rekeying.republish_by_row_key(bulky_topic, rules_df, target)
    # Unkeyed messages are not shuffled, so each file shows how many of them one task read.
    rows_per_file = count_rows_per_file(target.read(spark, rekeying.UNKEYED))
    assert sum(rows_per_file) == 1000 and max(rows_per_file) <= 250
    published_df = target.read_placed(spark).sort(*OUTPUT_POSITION_COLUMNS)
    assert [row.msg_offset for row in published_df.collect()] == list(
        range(1999, 0, -2)
    )


def test_replay_and_change_feed_do_not_cache_large_topic(
    spark, tmp_path, bulky_topic, monkeypatch, capsys
):
    original_commit = Dataset._commit
    monkeypatch.setattr(
        Dataset,
        "_commit",
        lambda self, df, *args: df.explain() or original_commit(self, df, *args),
    )
    rules_df = spark.createDataFrame(rules(("brand", "dim_brand", "id,name")))
    assert (
        accounting.replay_unmatched(bulky_topic, rules_df, f"{tmp_path}/replay").count()
        == 2000
    )
    job = ChangeFeed(spark, f"{tmp_path}/feed", lambda: rules_df)
    job.process(bulky_topic, "run.0")
    assert collect_sorted_rows(job.output.read(), "msg_offset", "action") == [
        (1, "insert")
    ]
    cached_relations = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "InMemoryRelation" in line
    ]
    assert not any("msg_time" in relation for relation in cached_relations)


@pytest.fixture
def member_tables(spark):
    changes = messages(
        change("member", id=1),
        change("member", "update", 2, {"id": 1}, id=2),
        change("member", "delete", 3, id="2"),
        change("member", "delete", 1, id=3),
        change("member", "insert", 2, id=3),
        change("member_archive", id=1),
        change("brand", id=1),
        "{",
    )
    events = log(
        event("member", "d", before={"id": 2}), event("brand", "d", before={"id": 2})
    )
    carts = messages(('{"member_id":1}', None), ('{"member_id":3}', "{}"), (None, "{}"))
    cells_df = frame(
        spark,
        CELL_SCHEMA,
        ("dim_member", "1", "id", "1", 0),
        ("dim_brand", "1", "id", "1", 0),
    )
    return *(to_batch_df(spark, rows) for rows in (changes, events, carts)), cells_df


def test_erasure_removes_member_under_all_ids_and_preserves_other_rows(
    spark, tmp_path, member_tables
):
    report_df = erasure.erase_members(
        *member_tables, erasure.MemberTableConfig("shop_app"), str(tmp_path)
    )
    assert collect_sorted_rows(report_df) == [
        ("1", "2", 3, 2, 0, 1, 1),
        ("2", "2", 3, 2, 1, 0, 0),
    ]
    changes_df = member_tables[0]
    retained_df = spark.read.parquet(f"{tmp_path}/changes").select(*changes_df.columns)
    assert collect_sorted_rows(retained_df) == collect_sorted_rows(
        changes_df.where("msg_offset IN (3, 4, 6, 7)")
    )
    summary_df = spark.read.parquet(f"{tmp_path}/summary")
    assert collect_sorted_rows(summary_df, "copy", "kept", "removed", "unchecked") == [
        ("cart_messages", 2, 1, 1),
        ("cells", 1, 1, 0),
        ("changes", 4, 4, 1),
        ("events", 1, 1, 0),
    ]


def test_erasure_splits_large_topic_across_tasks(
    spark, tmp_path, member_tables, bulky_topic
):
    _, *other_dfs = member_tables
    member_delete_df = to_batch_df(
        spark, messages(change("member", "delete", id=1), first_offset=2000)
    )
    config = erasure.MemberTableConfig("shop_app")
    report_df = erasure.erase_members(
        bulky_topic.union(member_delete_df), *other_dfs, config, str(tmp_path)
    )
    assert collect_sorted_rows(report_df) == [("1", "1", 1, 1, 0, 1, 1)]
    retained_df = spark.read.parquet(f"{tmp_path}/changes")
    assert collect_sorted_rows(
        retained_df, *bulky_topic.columns
    ) == collect_sorted_rows(bulky_topic)
    assert max(count_rows_per_file(retained_df)) <= 500


def test_erasure_fails_when_output_is_missing_rows(
    tmp_path, member_tables, monkeypatch
):
    monkeypatch.setattr(
        erasure, "write_table", lambda df, path: write_table(df.limit(1), path)
    )
    with pytest.raises(erasure.ErasureError, match="8 rows were read"):
        erasure.erase_members(
            *member_tables, erasure.MemberTableConfig("shop_app"), str(tmp_path)
        )
